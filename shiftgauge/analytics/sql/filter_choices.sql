-- The teams and levels on offer.
-- uses: agent_day_features, default_scores
SELECT filter_name, choice, count(DISTINCT agent_id) AS agent_count,
    min(metric_date) AS start_date, max(metric_date) AS end_date
FROM (
    SELECT agent_id, unnest(['team', 'level']) AS filter_name, unnest([team, risk_level]) AS choice
    FROM default_scores
) JOIN agent_day_features USING (agent_id) GROUP BY ALL
