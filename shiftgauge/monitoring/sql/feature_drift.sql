-- Each feature's weekly distance from the first week.
-- uses: training_set
WITH observed AS (
    SELECT date_trunc('week', metric_date)::DATE AS week, feature, value,
        week = min(week) OVER () AS is_first
    FROM training_set UNPIVOT (value FOR feature IN (COLUMNS('^rolling_|_vs_baseline$')))
), compared AS (
    SELECT *, unnest(if(
        is_first, (SELECT list(DISTINCT o.week) FROM observed o WHERE NOT o.is_first), [week]))
        AS week_start
    FROM observed
), shares AS (
    SELECT *,
        count(*) FILTER (is_first) OVER upto / count(*) FILTER (is_first) OVER whole
            - count(*) FILTER (NOT is_first) OVER upto / count(*) FILTER (NOT is_first) OVER whole
            AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY week_start, feature),
        upto AS (PARTITION BY week_start, feature ORDER BY round(value, 9))
)
SELECT week_start, feature, count(*) FILTER (NOT is_first) AS row_count,
    avg(value) FILTER (NOT is_first) AS mean_value, avg(value) FILTER (is_first) AS baseline_mean,
    max(abs(gap)) AS ks_distance
FROM shares GROUP BY ALL
