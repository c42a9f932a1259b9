-- Runs of at least three overloaded days.
-- uses: agent_day_features
WITH overloaded AS (
    SELECT *, metric_date - lag(metric_date) OVER by_date IS DISTINCT FROM 1 AS opens
    FROM agent_day_features WHERE calls_vs_baseline >= 1.15 - 1e-9
    WINDOW by_date AS (PARTITION BY agent_id ORDER BY metric_date)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY agent_id ORDER BY metric_date) AS spell
    FROM overloaded
)
SELECT agent_id, min(metric_date) AS start_date, max(metric_date) AS end_date,
    count(*)::INTEGER AS day_count, max(calls_vs_baseline) AS peak_ratio,
    sum(call_count)::BIGINT AS call_count, bool_or(metric_date = recovery_snapshot_date) AS ongoing
FROM numbered GROUP BY agent_id, spell HAVING count(*) >= 3
