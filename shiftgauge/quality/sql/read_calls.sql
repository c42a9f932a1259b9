-- The read values of the raw calls.
-- uses: read_rows
SELECT row_no, v['call_id']::BIGINT AS call_id, v['agent_id']::BIGINT AS agent_id,
    v['call_date']::DATE AS call_date, v['duration_seconds']::DOUBLE AS duration_seconds,
    v['acw_seconds']::DOUBLE AS acw_seconds, v['hold_seconds']::DOUBLE AS hold_seconds,
    v['transfer_count']::DOUBLE AS transfer_count, v['transcript_id']::BIGINT AS transcript_id
FROM read_rows WHERE table_name = 'calls'
