-- The team summary.
-- uses: default_scores
SELECT team, count(*) AS agent_count,
    round_even(round(avg(risk_score) * 1e4, 7), 0) / 1e4 AS mean_risk_score,
    round_even(round(median(risk_score) * 1e4, 7), 0) / 1e4 AS median_risk_score,
    max(risk_score) AS max_risk_score,
    count(*) FILTER (risk_level = 'Low') AS low_count,
    count(*) FILTER (risk_level = 'Moderate') AS moderate_count,
    count(*) FILTER (risk_level = 'High') AS high_count,
    round_even(round(avg(components[1]) * 1e4, 7), 0) / 1e4 AS mean_workload_score,
    round_even(round(avg(components[2]) * 1e4, 7), 0) / 1e4 AS mean_efficiency_friction_score,
    round_even(round(avg(components[3]) * 1e4, 7), 0) / 1e4 AS mean_tone_score,
    round_even(round(avg(components[4]) * 1e4, 7), 0) / 1e4 AS mean_recovery_context_score,
    moderate_count + high_count AS review_count,
    round_even(round(review_count / agent_count * 1e4, 7), 0) / 1e4 AS review_rate
FROM default_scores GROUP BY team
