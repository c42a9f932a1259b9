-- The accepted calls per agent and day.
-- uses: stream_call_intake
SELECT agent_id, call_date, count(*) AS call_count, avg(duration_seconds) AS avg_duration_seconds,
    avg(acw_seconds) AS avg_acw_seconds, avg(hold_seconds) AS avg_hold_seconds,
    avg(transfer_count) AS avg_transfer_count
FROM stream_call_intake GROUP BY ALL
