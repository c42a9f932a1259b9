-- The cleaned roster.
-- uses: filled_rows, read_agents
SELECT a.agent_id, row_no, v['name'] AS name, v['team'] AS team, v['role'] AS role,
    v['start_date']::DATE AS start_date,
    round_even(v['baseline_calls_per_day']::DOUBLE, 0)::BIGINT AS baseline_calls_per_day,
    round_even(v['baseline_avg_acw']::DOUBLE, 0)::BIGINT AS baseline_avg_acw,
    round_even(v['baseline_avg_call_duration']::DOUBLE, 0)::BIGINT AS baseline_avg_call_duration,
    a.site
FROM filled_rows JOIN read_agents a USING (row_no) WHERE table_name = 'agents'
