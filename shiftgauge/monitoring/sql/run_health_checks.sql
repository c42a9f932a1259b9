-- The five health checks of each run.
-- uses: score_file_violations
UNPIVOT (
    SELECT run_id, quality_status IS DISTINCT FROM 'failed' AS quality_not_failed,
        row_count > 0 AND repeated_agents = 0 AS one_row_per_agent,
        not_finite_rows = 0 AND out_of_range_rows = 0 AS scores_in_range,
        overlapping_agents IS NOT DISTINCT FROM 0 AS no_split_overlap,
        (list_has_all(feature_columns, [
            'agent_id', 'metric_date', 'team', 'rolling_call_count', 'calls_vs_baseline',
            'acw_vs_baseline', 'duration_vs_baseline', 'rolling_avg_hold_seconds',
            'rolling_avg_transfer_count', 'rolling_avg_sentiment_score',
            'rolling_negative_call_rate', 'rolling_avg_negative_keyword_count'
        ]) AND list_has_all(score_columns, [
            'agent_id', 'team', 'risk_level', 'risk_score', 'workload_score',
            'efficiency_friction_score', 'tone_score', 'recovery_context_score'
        ])) IS TRUE AS required_columns_present
    FROM score_runs JOIN score_file_violations USING (run_id)
) ON COLUMNS(* EXCLUDE (run_id)) INTO NAME check_name VALUE passed
