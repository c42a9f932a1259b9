-- The cleaned time-off records.
-- uses: filled_rows, clean_agents
SELECT v['timeoff_id']::BIGINT AS timeoff_id, row_no, v['agent_id']::BIGINT AS agent_id,
    round_even(v['pto_balance_hours']::DOUBLE, 0)::BIGINT AS pto_balance_hours,
    round_even(v['vacation_days_available']::DOUBLE, 0)::BIGINT AS vacation_days_available,
    round_even(v['pto_used_hours_30d']::DOUBLE, 0)::BIGINT AS pto_used_hours_30d,
    v['last_pto_date']::DATE AS last_pto_date
FROM filled_rows
WHERE table_name = 'timeoff' AND v['agent_id']::BIGINT IN (SELECT agent_id FROM clean_agents)
