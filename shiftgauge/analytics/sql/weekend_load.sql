-- Weekend against weekday load per team.
-- uses: windowed_features
SELECT team, isodow(metric_date) >= 6 AS is_weekend, count(*) AS agent_days,
    sum(f.call_count)::BIGINT AS call_count,
    sum(f.call_count) / sum(baseline_calls_per_day) AS load_vs_baseline,
    sum(f.negative_call_rate * f.call_count) / nullif(sum(f.call_count), 0) AS negative_call_rate
FROM windowed_features f WHERE window_rows = 1 GROUP BY team, is_weekend
