-- The four components of each agent.
-- uses: default_scores
SELECT agent_id, metric_date, workload_score, efficiency_friction_score, tone_score,
    recovery_context_score
FROM default_scores
