-- The read values of the raw labels.
-- uses: read_rows
SELECT row_no, v['agent_id']::BIGINT AS agent_id, v['label_date']::DATE AS label_date,
    v['latent_pressure_score']::DOUBLE AS latent_pressure_score,
    v['pressure_band'] AS pressure_band,
    v['simulated_pressure_event']::BOOLEAN AS simulated_pressure_event,
    v['synthetic_stress_label']::DOUBLE AS synthetic_stress_label
FROM read_rows WHERE table_name = 'daily_labels'
