-- Scores by team and role, with small groups pooled.
-- uses: default_scores
SELECT if(pooled, '', s.team) AS team, if(pooled, '', s.role) AS role, pooled,
    count(*) AS agent_count, avg(risk_score) AS mean_risk_score,
    avg((risk_level != 'Low')::INTEGER) AS review_rate
FROM (SELECT *, count(*) OVER (PARTITION BY team, role) < 3 AS pooled FROM default_scores) s
GROUP BY ALL HAVING count(*) >= 3
