-- The read values of the raw agents.
-- uses: read_rows, missing_spellings
SELECT r.row_no, v['agent_id']::BIGINT AS agent_id, v['name'] AS name, v['team'] AS team,
    v['role'] AS role, v['start_date']::DATE AS start_date,
    v['baseline_calls_per_day']::DOUBLE AS baseline_calls_per_day,
    v['baseline_avg_acw']::DOUBLE AS baseline_avg_acw,
    v['baseline_avg_call_duration']::DOUBLE AS baseline_avg_call_duration,
    if(a.site IN (FROM missing_spellings), NULL, a.site) AS site
FROM read_rows r JOIN agents a USING (row_no) WHERE table_name = 'agents'
