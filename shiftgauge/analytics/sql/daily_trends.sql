-- Rolling workload and tone per day.
-- uses: agent_day_features
SELECT metric_date, count(*) AS agent_days,
    round_even(round(sum(rolling_call_count) * 1e4, 7), 0) / 1e4 AS total_rolling_calls,
    round_even(round(avg(calls_vs_baseline) * 1e4, 7), 0) / 1e4 AS mean_calls_vs_baseline,
    round_even(round(avg(acw_vs_baseline) * 1e4, 7), 0) / 1e4 AS mean_acw_vs_baseline,
    round_even(round(avg(duration_vs_baseline) * 1e4, 7), 0) / 1e4 AS mean_duration_vs_baseline,
    round_even(round(avg(rolling_negative_call_rate) * 1e4, 7), 0) / 1e4 AS mean_negative_call_rate,
    round_even(round(avg(rolling_avg_sentiment_score) * 1e4, 7), 0) / 1e4 AS mean_sentiment_score
FROM agent_day_features GROUP BY ALL
