-- The correlation matrix of the features that vary.
-- uses: agent_day_features
WITH observed AS (
    FROM agent_day_features UNPIVOT (value FOR feature IN (
        rolling_call_count, calls_vs_baseline, acw_vs_baseline, duration_vs_baseline,
        rolling_avg_hold_seconds, rolling_avg_transfer_count, rolling_avg_sentiment_score,
        rolling_negative_call_rate, rolling_avg_negative_keyword_count))
    WINDOW whole AS (PARTITION BY feature)
    QUALIFY max(value) OVER whole - min(value) OVER whole > 1e-9
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    round_even(round(corr(a.value, b.value) * 1e4, 7), 0) / 1e4 AS pearson_r
FROM observed a JOIN observed b USING (agent_id, metric_date) GROUP BY ALL
