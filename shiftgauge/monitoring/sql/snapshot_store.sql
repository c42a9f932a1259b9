-- The stored scores.
-- uses: offered_runs
SELECT version AS run_version, agent_id, metric_date, risk_score, risk_level, workload_score,
    efficiency_friction_score, tone_score, recovery_context_score
FROM past_scores JOIN offered_runs USING (run_id) WHERE outcome = 'stored'
