-- The read values of the raw time-off records.
-- uses: read_rows
SELECT row_no, v['timeoff_id']::BIGINT AS timeoff_id, v['agent_id']::BIGINT AS agent_id,
    v['pto_balance_hours']::DOUBLE AS pto_balance_hours,
    v['vacation_days_available']::DOUBLE AS vacation_days_available,
    v['pto_used_hours_30d']::DOUBLE AS pto_used_hours_30d,
    v['last_pto_date']::DATE AS last_pto_date
FROM read_rows WHERE table_name = 'timeoff'
