-- The allowed features and the target.
-- uses: agent_day_features, clean_daily_labels
SELECT f.agent_id, metric_date, team, COLUMNS('^rolling_'), COLUMNS('_vs_baseline$'),
    synthetic_stress_label::INTEGER AS actual
FROM agent_day_features f
JOIN clean_daily_labels l ON l.agent_id = f.agent_id AND label_date = metric_date
