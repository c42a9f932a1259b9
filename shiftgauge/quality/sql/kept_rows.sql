-- The raw rows that reach their cleaned table.
-- uses: clean_agents, clean_timeoff, clean_calls, clean_transcripts, clean_daily_labels
SELECT 'agents' AS table_name, row_no FROM clean_agents
UNION ALL SELECT 'timeoff', row_no FROM clean_timeoff
UNION ALL SELECT 'calls', row_no FROM clean_calls
UNION ALL SELECT 'transcripts', row_no FROM clean_transcripts
UNION ALL SELECT 'daily_labels', row_no FROM clean_daily_labels
