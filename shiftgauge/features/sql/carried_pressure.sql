-- Excess load with a clipped carry-over, one day at a time.
-- uses: windowed_features
WITH RECURSIVE days AS (
    SELECT agent_id, metric_date, call_count / baseline_calls_per_day - 1 AS excess_load,
        row_number() OVER (PARTITION BY agent_id ORDER BY metric_date) AS step
    FROM windowed_features WHERE window_rows = 1
), walk AS (
    SELECT DISTINCT agent_id, 0::BIGINT AS step, 0::DOUBLE AS level FROM days
    UNION ALL
    SELECT d.agent_id, d.step, least(greatest(0.55 * level + 0.45 * excess_load, 0), 1)
    FROM walk w JOIN days d ON d.agent_id = w.agent_id AND d.step = w.step + 1
)
SELECT agent_id, metric_date, excess_load, if(level <= 1e-9, 0, level) AS carried,
    CASE WHEN level >= 0.65 - 1e-9 THEN 'High' WHEN level >= 0.40 - 1e-9 THEN 'Elevated'
        ELSE 'Low' END AS band,
    band = 'High' AS flagged
FROM days JOIN walk USING (agent_id, step)
