-- Every feature row under rolling windows of 1, 3, 7 and 14 rows, with its agent's context.
-- uses: clean_agents, clean_timeoff, clean_daily_labels, context_gaps, daily_call_metrics
WITH days AS (
    SELECT agent_id, metric_date, coalesce(COLUMNS('call_count|^avg_|_rate$'), 0) AS "\0"
    FROM (SELECT agent_id, label_date AS metric_date FROM clean_daily_labels)
    ANTI JOIN context_gaps USING (agent_id)
    LEFT JOIN daily_call_metrics USING (agent_id, metric_date)
), rolled AS (
    SELECT *,
        avg(call_count) OVER recent AS rolling_call_count,
        avg(avg_duration_seconds) OVER recent AS rolling_avg_duration_seconds,
        avg(avg_acw_seconds) OVER recent AS rolling_avg_acw_seconds,
        avg(avg_hold_seconds) OVER recent AS rolling_avg_hold_seconds,
        avg(avg_transfer_count) OVER recent AS rolling_avg_transfer_count,
        if(abs(avg(avg_sentiment_score) OVER recent) <= 1e-9, 0,
            avg(avg_sentiment_score) OVER recent) AS rolling_avg_sentiment_score,
        avg(negative_call_rate) OVER recent AS rolling_negative_call_rate,
        avg(avg_negative_keyword_count) OVER recent AS rolling_avg_negative_keyword_count,
        max(metric_date) OVER () AS recovery_snapshot_date
    FROM (SELECT *, unnest([1, 3, 7, 14]) AS window_rows FROM days)
    WINDOW recent AS (
        PARTITION BY agent_id, window_rows ORDER BY metric_date ROWS window_rows - 1 PRECEDING)
)
SELECT rolled.*, name, team, role, baseline_calls_per_day,
    pto_balance_hours, vacation_days_available, pto_used_hours_30d,
    rolling_call_count / baseline_calls_per_day AS calls_vs_baseline,
    rolling_avg_acw_seconds / baseline_avg_acw AS acw_vs_baseline,
    rolling_avg_duration_seconds / baseline_avg_call_duration AS duration_vs_baseline,
    greatest(recovery_snapshot_date - last_pto_date, 0)::INTEGER AS days_since_pto_at_snapshot
FROM rolled JOIN clean_agents USING (agent_id) JOIN clean_timeoff USING (agent_id)
