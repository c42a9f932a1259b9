-- Each agent's latest inputs and score under the default window and weights.
-- uses: latest_inputs, weighted_scores
SELECT *, components[1] AS workload_score, components[2] AS efficiency_friction_score,
    components[3] AS tone_score, components[4] AS recovery_context_score
FROM latest_inputs JOIN weighted_scores USING (agent_id, window_rows)
WHERE window_rows = 7 AND scenario = 'default'
