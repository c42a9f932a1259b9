-- The cleaned calls.
-- uses: filled_rows, clean_agents
SELECT v['call_id']::BIGINT AS call_id, row_no, v['agent_id']::BIGINT AS agent_id,
    v['call_date']::DATE AS call_date,
    round_even(v['duration_seconds']::DOUBLE, 0)::BIGINT AS duration_seconds,
    round_even(v['acw_seconds']::DOUBLE, 0)::BIGINT AS acw_seconds,
    round_even(v['hold_seconds']::DOUBLE, 0)::BIGINT AS hold_seconds,
    round_even(v['transfer_count']::DOUBLE, 0)::BIGINT AS transfer_count,
    v['transcript_id']::BIGINT AS transcript_id
FROM filled_rows
WHERE table_name = 'calls' AND v['agent_id']::BIGINT IN (SELECT agent_id FROM clean_agents)
    AND v['call_id'] || '+' || v['transcript_id'] IN (
        SELECT t.v['call_id'] || '+' || t.v['transcript_id']
        FROM filled_rows t WHERE t.table_name = 'transcripts')
