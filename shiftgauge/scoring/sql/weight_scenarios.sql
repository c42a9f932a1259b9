-- Scores under other weights.
-- uses: weighted_scores, default_scores
SELECT w.scenario, agent_id, w.risk_score, w.risk_level, d.risk_level AS default_level,
    w.risk_level != d.risk_level AS level_changed
FROM weighted_scores w JOIN default_scores d USING (agent_id, window_rows)
WHERE w.scenario IN ('equal', 'workload_only', 'no_recovery')
