-- What the feature table covers.
-- uses: agent_day_features
SELECT scope, part AS team, count(*) AS row_count, count(DISTINCT agent_id) AS agent_count,
    count(DISTINCT metric_date) AS date_count, min(metric_date) AS start_date,
    max(metric_date) AS end_date, count(*) FILTER (call_count = 0) AS zero_call_days
FROM (
    SELECT *, unnest(['team', 'all']) AS scope, unnest([team, '']) AS part FROM agent_day_features
)
GROUP BY scope, part
