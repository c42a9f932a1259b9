-- The mean baseline ratios per day, as series.
-- uses: daily_trends
SELECT *, round(mean_ratio - 1, 4) + 0 AS excess FROM (
    SELECT metric_date,
        unnest(['calls_vs_baseline', 'acw_vs_baseline', 'duration_vs_baseline']) AS series,
        unnest([mean_calls_vs_baseline, mean_acw_vs_baseline, mean_duration_vs_baseline])
            AS mean_ratio
    FROM daily_trends
)
