-- The holes in the agent-by-date grid and the calls on them.
-- uses: clean_agents, clean_calls, clean_daily_labels
WITH grid AS (
    SELECT agent_id,
        unnest((SELECT list(DISTINCT label_date) FROM clean_daily_labels)) AS label_date
    FROM clean_agents
)
SELECT g.agent_id, g.label_date, count(c.call_id) AS lost_calls
FROM grid g
ANTI JOIN clean_daily_labels USING (agent_id, label_date)
LEFT JOIN clean_calls c ON c.agent_id = g.agent_id AND c.call_date = g.label_date
GROUP BY ALL
