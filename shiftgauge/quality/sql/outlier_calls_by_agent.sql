-- Each agent's calls outside the fences.
-- uses: clean_calls, fenced_values
SELECT agent_id, count(DISTINCT row_no) AS call_count,
    count(*) FILTER (is_outlier AND column_name = 'duration_seconds') AS duration_outliers,
    count(*) FILTER (is_outlier AND column_name = 'acw_seconds') AS acw_outliers,
    count(*) FILTER (is_outlier AND column_name = 'hold_seconds') AS hold_outliers,
    count(DISTINCT row_no) FILTER (is_outlier) AS outlier_calls,
    outlier_calls / call_count AS outlier_share
FROM clean_calls JOIN fenced_values USING (row_no) WHERE table_name = 'calls' GROUP BY agent_id
