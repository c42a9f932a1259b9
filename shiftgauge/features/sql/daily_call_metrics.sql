-- Workload and tone per agent and day.
-- uses: clean_calls, clean_transcripts
SELECT agent_id, call_date AS metric_date, count(*) AS call_count,
    avg(duration_seconds) AS avg_duration_seconds,
    avg(acw_seconds) AS avg_acw_seconds,
    avg(hold_seconds) AS avg_hold_seconds,
    avg(transfer_count) AS avg_transfer_count,
    if(abs(avg(sentiment_score)) <= 1e-9, 0, avg(sentiment_score)) AS avg_sentiment_score,
    avg((sentiment_label = 'Negative')::INTEGER) AS negative_call_rate,
    avg(negative_keyword_count) AS avg_negative_keyword_count
FROM clean_calls JOIN clean_transcripts USING (call_id, transcript_id) GROUP BY ALL
