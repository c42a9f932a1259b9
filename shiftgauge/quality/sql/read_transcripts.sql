-- The read values of the raw transcripts.
-- uses: read_rows
SELECT row_no, v['transcript_id']::BIGINT AS transcript_id, v['call_id']::BIGINT AS call_id,
    v['transcript_text'] AS transcript_text, v['sentiment_label'] AS sentiment_label,
    v['sentiment_score']::DOUBLE AS sentiment_score,
    v['negative_keyword_count']::DOUBLE AS negative_keyword_count
FROM read_rows WHERE table_name = 'transcripts'
