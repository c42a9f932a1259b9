-- The five-number summary per team.
-- uses: default_scores
SELECT team, count(*) AS agent_count, min(risk_score) AS min_score,
    quantile_cont(risk_score, 0.25) AS q1, median(risk_score) AS median_score,
    quantile_cont(risk_score, 0.75) AS q3, max(risk_score) AS max_score
FROM default_scores GROUP BY ALL
