-- The agents that cannot be scored.
-- uses: clean_agents, clean_timeoff, clean_daily_labels
SELECT agent_id, timeoff_id IS NULL AS no_timeoff,
    timeoff_id IS NOT NULL AND last_pto_date IS NULL AS no_pto_date,
    baseline_avg_acw = 0 AS zero_baseline,
    (SELECT count(*) FROM clean_daily_labels l WHERE l.agent_id = a.agent_id) AS agent_days
FROM clean_agents a LEFT JOIN clean_timeoff USING (agent_id)
WHERE last_pto_date IS NULL OR baseline_avg_acw = 0
