-- The audit of erasing the agents who asked for it.
-- uses: request_standing, transcript_standing
WITH owned AS (
    SELECT 'agents' AS table_name, agent_id FROM agents
    UNION ALL SELECT 'timeoff', agent_id FROM timeoff
    UNION ALL SELECT 'calls', agent_id FROM calls
    UNION ALL SELECT 'daily_labels', agent_id FROM daily_labels
    UNION ALL SELECT 'call_corrections', agent_id FROM call_corrections
    UNION ALL SELECT 'past_predictions', agent_id FROM past_predictions
    UNION ALL SELECT 'past_scores', agent_id FROM past_scores
), judged AS (
    SELECT table_name, asked AND NOT held AS erased, asked AND held AS blocked
    FROM owned LEFT JOIN request_standing USING (agent_id)
    UNION ALL SELECT 'transcripts', erased, blocked FROM transcript_standing
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_removed,
    count(*) FILTER (erased IS NOT TRUE) AS rows_after,
    count(*) FILTER (blocked AND NOT erased) AS rows_blocked
FROM judged GROUP BY table_name
