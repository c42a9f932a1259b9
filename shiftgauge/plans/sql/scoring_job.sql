-- Each agent's contributions, score and level.
-- uses: default_scores
SELECT agent_id, metric_date, name, team, role, contributions[1] AS workload_contribution,
    contributions[2] AS efficiency_friction_contribution, contributions[3] AS tone_contribution,
    contributions[4] AS recovery_context_contribution, risk_score, risk_level
FROM default_scores
