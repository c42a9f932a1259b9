-- False alarms and misses by role and site.
-- uses: usable_predictions, clean_agents
WITH sites AS (
    SELECT *, regexp_replace(site, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS bare
    FROM clean_agents
), memberships AS (
    SELECT agent_id, unnest(['role', 'site']) AS dimension,
        unnest([role, coalesce(nullif(bare, ''), 'Unknown')]) AS subgroup
    FROM sites
)
SELECT model, dimension, subgroup, count(DISTINCT agent_id) AS agent_count, count(*) AS row_count,
    avg(predicted) FILTER (actual = 0) AS false_positive_rate,
    avg(1 - predicted) FILTER (actual = 1) AS false_negative_rate
FROM usable_predictions JOIN memberships USING (agent_id) GROUP BY ALL HAVING agent_count >= 3
