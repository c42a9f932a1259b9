-- The cleaned transcripts.
-- uses: filled_rows, clean_calls
FROM (
    SELECT v['transcript_id']::BIGINT AS transcript_id, row_no, v['call_id']::BIGINT AS call_id,
        v['transcript_text'] AS transcript_text, v['sentiment_label'] AS sentiment_label,
        v['sentiment_score']::DOUBLE AS sentiment_score,
        round_even(v['negative_keyword_count']::DOUBLE, 0)::BIGINT AS negative_keyword_count
    FROM filled_rows WHERE table_name = 'transcripts'
) SEMI JOIN clean_calls USING (call_id, transcript_id)
