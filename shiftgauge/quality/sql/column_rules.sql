-- The declared columns of the five feeds, with their kind and valid values.
SELECT * FROM (VALUES
    ('agents', 'agent_id', 'id', 1, NULL, NULL),
    ('agents', 'name', 'text', NULL, NULL, NULL),
    ('agents', 'team', 'text', NULL, NULL, NULL),
    ('agents', 'role', 'text', NULL, NULL, NULL),
    ('agents', 'start_date', 'date', NULL, NULL, NULL),
    ('agents', 'baseline_calls_per_day', 'number', 1, NULL, NULL),
    ('agents', 'baseline_avg_acw', 'number', 0, NULL, NULL),
    ('agents', 'baseline_avg_call_duration', 'number', 1, NULL, NULL),
    ('timeoff', 'timeoff_id', 'id', 1, NULL, NULL),
    ('timeoff', 'agent_id', 'id', 1, NULL, NULL),
    ('timeoff', 'pto_balance_hours', 'number', 0, NULL, NULL),
    ('timeoff', 'vacation_days_available', 'number', 0, NULL, NULL),
    ('timeoff', 'pto_used_hours_30d', 'number', 0, NULL, NULL),
    ('timeoff', 'last_pto_date', 'date', NULL, NULL, NULL),
    ('calls', 'call_id', 'id', 1, NULL, NULL),
    ('calls', 'agent_id', 'id', 1, NULL, NULL),
    ('calls', 'call_date', 'date', NULL, NULL, NULL),
    ('calls', 'duration_seconds', 'number', 120, NULL, NULL),
    ('calls', 'acw_seconds', 'number', 30, NULL, NULL),
    ('calls', 'hold_seconds', 'number', 0, NULL, NULL),
    ('calls', 'transfer_count', 'number', NULL, NULL, ['0.0', '1.0', '2.0', '3.0']),
    ('calls', 'transcript_id', 'id', 1, NULL, NULL),
    ('transcripts', 'transcript_id', 'id', 1, NULL, NULL),
    ('transcripts', 'call_id', 'id', 1, NULL, NULL),
    ('transcripts', 'transcript_text', 'text', NULL, NULL, NULL),
    ('transcripts', 'sentiment_label', 'text', NULL, NULL, ['Positive', 'Neutral', 'Negative']),
    ('transcripts', 'sentiment_score', 'number', -1, 1, NULL),
    ('transcripts', 'negative_keyword_count', 'number', 0, NULL, NULL),
    ('daily_labels', 'agent_id', 'id', 1, NULL, NULL),
    ('daily_labels', 'label_date', 'date', NULL, NULL, NULL),
    ('daily_labels', 'latent_pressure_score', 'number', 0, 1, NULL),
    ('daily_labels', 'pressure_band', 'text', NULL, NULL, ['Low', 'Elevated', 'High']),
    ('daily_labels', 'simulated_pressure_event', 'flag', NULL, NULL, NULL),
    ('daily_labels', 'synthetic_stress_label', 'number', NULL, NULL, ['0.0', '1.0'])
) AS rules(table_name, column_name, kind, minimum, maximum, allowed)
