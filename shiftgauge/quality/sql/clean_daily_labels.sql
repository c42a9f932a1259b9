-- The cleaned labels.
-- uses: filled_rows, clean_agents
SELECT v['agent_id']::BIGINT AS agent_id, v['label_date']::DATE AS label_date, row_no,
    v['latent_pressure_score']::DOUBLE AS latent_pressure_score,
    v['pressure_band'] AS pressure_band,
    v['simulated_pressure_event']::BOOLEAN AS simulated_pressure_event,
    v['synthetic_stress_label']::DOUBLE::BIGINT AS synthetic_stress_label
FROM filled_rows
WHERE table_name = 'daily_labels' AND v['agent_id']::BIGINT IN (SELECT agent_id FROM clean_agents)
