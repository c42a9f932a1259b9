-- The keywords in every raw transcript.
-- uses: negative_keywords
SELECT row_no, [word FOR word IN words IF contains(lower(transcript_text), word)] AS keywords,
    len(keywords)::INTEGER AS hit_count
FROM (SELECT *, (FROM negative_keywords) AS words FROM transcripts)
