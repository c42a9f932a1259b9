-- The label rows that contradict their pressure score.
-- uses: read_daily_labels
SELECT row_no, agent_id, label_date,
    CASE WHEN latent_pressure_score >= 0.65 THEN 'High'
        WHEN latent_pressure_score >= 0.40 THEN 'Elevated' ELSE 'Low' END AS expected_band,
    (expected_band = 'High')::INTEGER AS expected_label,
    coalesce(pressure_band != expected_band, false) AS band_differs,
    coalesce(synthetic_stress_label != expected_label, false) AS label_differs
FROM read_daily_labels WHERE latent_pressure_score IS NOT NULL AND (band_differs OR label_differs)
