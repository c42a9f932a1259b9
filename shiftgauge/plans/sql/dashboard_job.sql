-- The overview figures of the default presets.
-- uses: agent_day_features, default_scores, score_search
WITH history AS (
    SELECT agent_id, count(*) AS all_days,
        count(*) FILTER (metric_date BETWEEN DATE '2026-03-18' AND DATE '2026-03-30') AS recent_days
    FROM agent_day_features GROUP BY agent_id
), selected AS (
    SELECT 'all' AS preset, agent_id FROM default_scores
    UNION ALL SELECT 'review', agent_id FROM default_scores WHERE risk_level != 'Low'
    UNION ALL SELECT 'desks', agent_id FROM score_search
    WHERE team IN ('Accounts Desk', 'Returns', 'Atención Plus')
)
SELECT preset, count(agent_id) AS agent_count, count(DISTINCT team) AS team_count,
    count(*) FILTER (risk_level != 'Low') AS review_count, avg(risk_score) AS mean_score,
    coalesce(sum(if(preset = 'review', recent_days, all_days)), 0)::BIGINT AS history_rows
FROM (SELECT unnest(['all', 'review', 'desks', 'nobody']) AS preset)
LEFT JOIN selected USING (preset)
LEFT JOIN default_scores USING (agent_id)
LEFT JOIN history USING (agent_id)
GROUP BY preset
