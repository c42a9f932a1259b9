-- The calls and transcripts that arrive within two days of each other.
-- uses: read_calls, read_transcripts
SELECT c.row_no AS call_row_no, t.row_no AS transcript_row_no, c.call_id, c.agent_id, c.call_date,
    t.sentiment_label, t.sentiment_score
FROM read_calls c
JOIN read_transcripts t USING (call_id, transcript_id)
JOIN calls rc ON rc.row_no = c.row_no
JOIN transcripts rt ON rt.row_no = t.row_no
WHERE c.agent_id IS NOT NULL AND c.call_date IS NOT NULL
    AND abs(epoch_us(rc.received_at) - epoch_us(rt.received_at)) <= 48 * 3600 * 1000000::BIGINT
