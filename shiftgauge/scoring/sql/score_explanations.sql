-- The sentences that explain each score.
-- uses: default_scores
WITH shown AS (
    SELECT *,
        [round_even(round(x * 100, 7), 0) / 100 + 0.0 FOR x IN [
            calls_vs_baseline, acw_vs_baseline, duration_vs_baseline, rolling_avg_transfer_count,
            rolling_avg_sentiment_score, rolling_avg_negative_keyword_count]] AS two,
        [round_even(round(x * 10, 8), 0) / 10 FOR x IN [risk_score, list_max(components)]] AS one,
        [round_even(round(x, 9), 0)
            FOR x IN [rolling_avg_hold_seconds, 100 * rolling_negative_call_rate]] AS whole
    FROM default_scores
)
SELECT agent_id,
    printf('Rolling calls are %.2f× the agent''s personal baseline.', two[1])
        AS workload_explanation,
    printf('Rolling ACW is %.2f× baseline, duration is %.2f× baseline, hold time is %.0fs, '
        || 'and transfers average %.2f per call.', two[2], two[3], whole[1], two[4])
        AS efficiency_explanation,
    printf('Negative calls are %.0f%%, average sentiment is %.2f, '
        || 'and negative keywords average %.2f per call.', whole[2], two[5], two[6])
        AS tone_explanation,
    printf('The snapshot shows %d PTO hours, %d vacation days, %d PTO hours used in 30 days, '
        || 'and %d days since PTO.', pto_balance_hours, vacation_days_available,
        pto_used_hours_30d, days_since_pto_at_snapshot) AS recovery_explanation,
    ['workload', 'efficiency friction', 'customer tone', 'recovery context']
        [list_position(components, list_max(components))] AS top_component,
    printf('%s review level (%.1f/100). The largest component is %s at %.1f/100.',
        risk_level, one[1], top_component, one[2]) AS explanation,
    'This score helps to review working conditions. '
        || 'It is not a diagnosis and not a performance rating.' AS notice
FROM shown
