-- The twelve factors of each agent under every window.
-- uses: latest_inputs
WITH ranges(factor, component, direction, low, high, share) AS (VALUES
    ('calls_vs_baseline', 'workload_score', 'up', 0.75, 1.15, 0.40),
    ('acw_vs_baseline', 'efficiency_friction_score', 'up', 1, 1.35, 0.20 / 4),
    ('duration_vs_baseline', 'efficiency_friction_score', 'up', 1, 1.35, 0.20 / 4),
    ('rolling_avg_hold_seconds', 'efficiency_friction_score', 'up', 40, 120, 0.20 / 4),
    ('rolling_avg_transfer_count', 'efficiency_friction_score', 'up', 0.15, 0.8, 0.20 / 4),
    ('rolling_negative_call_rate', 'tone_score', 'up', 0, 0.15, 0.25 / 3),
    ('rolling_avg_sentiment_score', 'tone_score', 'negated', 0, 0.6, 0.25 / 3),
    ('rolling_avg_negative_keyword_count', 'tone_score', 'up', 0, 0.5, 0.25 / 3),
    ('pto_balance_hours', 'recovery_context_score', 'down', 0, 80, 0.15 / 4),
    ('vacation_days_available', 'recovery_context_score', 'down', 0, 10, 0.15 / 4),
    ('pto_used_hours_30d', 'recovery_context_score', 'down', 0, 16, 0.15 / 4),
    ('days_since_pto_at_snapshot', 'recovery_context_score', 'up', 14, 120, 0.15 / 4)
), inputs AS (
    UNPIVOT (
        SELECT agent_id, window_rows, COLUMNS('^rolling_|_vs_|pto_|^vacation_')::DOUBLE
        FROM latest_inputs
    ) ON COLUMNS(* EXCLUDE (agent_id, window_rows)) INTO NAME factor VALUE input_value
), rising AS (
    SELECT *, if(direction = 'negated', -input_value, input_value) AS x,
        least(greatest(100 * (x - low) / (high - low), 0), 100) AS up
    FROM inputs JOIN ranges USING (factor)
)
SELECT agent_id, window_rows, factor, component, input_value,
    if(direction = 'down', 100 - up, up) AS scaled_value, scaled_value * share AS points
FROM rising
