-- What relationship repair removed, and what stays incomplete.
-- uses: rejected_rows, missing_agent_days, clean_agents, clean_timeoff
SELECT check_name, count(row_no) AS amount
FROM (VALUES
    ('timeoff_orphan_agents_removed', 'timeoff', 'orphan_agent'),
    ('calls_orphan_agents_removed', 'calls', 'orphan_agent'),
    ('daily_labels_orphan_agents_removed', 'daily_labels', 'orphan_agent'),
    ('unmatched_calls_removed', 'calls', 'unmatched_pair'),
    ('unmatched_transcripts_removed', 'transcripts', 'unmatched_pair')
) AS checks(check_name, table_name, reason)
LEFT JOIN rejected_rows USING (table_name, reason) GROUP BY ALL
UNION ALL SELECT 'missing_agent_day_labels', count(*) FROM missing_agent_days
UNION ALL SELECT 'agents_without_timeoff', count(*)
FROM clean_agents ANTI JOIN clean_timeoff USING (agent_id)
