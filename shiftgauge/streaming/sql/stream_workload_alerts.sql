-- The sliding weeks of overload.
-- uses: stream_call_intake, clean_agents
SELECT agent_id, window_end, count(*) AS week_calls,
    count(*) / 7 / min(baseline_calls_per_day) AS load_ratio
FROM (SELECT agent_id, call_date + unnest(range(7))::INTEGER AS window_end FROM stream_call_intake)
JOIN clean_agents USING (agent_id)
GROUP BY agent_id, window_end HAVING load_ratio >= 1.15 - 1e-9
