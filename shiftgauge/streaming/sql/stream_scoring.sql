-- The scores once everything has arrived.
-- uses: default_scores
SELECT agent_id, metric_date, workload_score, efficiency_friction_score, tone_score,
    recovery_context_score, risk_score, risk_level
FROM default_scores
