-- The feature table.
-- uses: windowed_features
SELECT agent_id, metric_date, team, call_count, avg_duration_seconds, avg_acw_seconds,
    avg_hold_seconds, avg_transfer_count, avg_sentiment_score, negative_call_rate,
    avg_negative_keyword_count, COLUMNS('^rolling_'), COLUMNS('_vs_baseline$'),
    recovery_snapshot_date, days_since_pto_at_snapshot
FROM windowed_features WHERE window_rows = 7
