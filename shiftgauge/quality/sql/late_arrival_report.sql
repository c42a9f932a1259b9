-- How long each day's calls take to be complete.
-- uses: clean_calls, clean_transcripts
WITH lags AS (
    SELECT c.call_date,
        make_timestamp(epoch_us(greatest(rc.received_at, rt.received_at)))::DATE
            - c.call_date AS lag
    FROM clean_calls c
    JOIN clean_transcripts t USING (call_id)
    JOIN calls rc ON rc.row_no = c.row_no
    JOIN transcripts rt ON rt.row_no = t.row_no
)
SELECT call_date, count(*) AS call_count,
    count(*) FILTER (lag < 0) AS early_calls,
    count(*) FILTER (lag IN (0, 1)) AS on_time_calls,
    count(*) FILTER (lag > 1) AS late_calls,
    max(lag)::INTEGER AS max_lag_days,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100]::INTEGER AS p99_lag_days
FROM lags GROUP BY call_date
