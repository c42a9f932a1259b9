-- The score history under the pseudonyms of the demonstration secret.
-- uses: sound_scores
SELECT sha256('demo-secret:model-review:' || agent_id) AS pseudonym, run_id, metric_date,
    risk_score, risk_level, workload_score, efficiency_friction_score, tone_score,
    recovery_context_score
FROM sound_scores
