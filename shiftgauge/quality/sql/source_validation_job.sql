-- The violations of the data contract.
-- uses: column_rules, cell_fault_report, repeated_keys, unmatched_pairs, read_cells
-- uses: read_agents, read_timeoff, read_daily_labels
WITH known AS (SELECT DISTINCT agent_id FROM read_agents WHERE agent_id IS NOT NULL)
SELECT 'empty' AS rule, table_name, 'rows' AS subject, (count(row_no) = 0)::BIGINT AS violations
FROM column_rules LEFT JOIN read_cells USING (table_name, column_name) GROUP BY table_name
UNION ALL
SELECT 'bad_cell', table_name, column_name,
    missing_cells + blank_cells + unreadable_cells + out_of_range_cells
FROM cell_fault_report
UNION ALL
SELECT 'repeated_key', table_name, key_name, coalesce(sum(row_count - 1), 0)::BIGINT
FROM (VALUES
    ('agents', 'agent_id'), ('timeoff', 'timeoff_id'), ('timeoff', 'agent_id'),
    ('calls', 'call_id'), ('calls', 'transcript_id'), ('transcripts', 'transcript_id'),
    ('transcripts', 'call_id'), ('daily_labels', 'agent_id+label_date')
) AS declared(table_name, key_name)
LEFT JOIN repeated_keys USING (table_name, key_name) GROUP BY table_name, key_name
UNION ALL
SELECT 'unknown_agent', table_name, 'agent_id',
    count(value) FILTER (TRY_CAST(value AS BIGINT) NOT IN (FROM known))
FROM column_rules LEFT JOIN read_cells USING (table_name, column_name)
WHERE column_name = 'agent_id' AND table_name != 'agents' GROUP BY table_name
UNION ALL
SELECT 'no_timeoff', 'agents', 'agent_id', count(*)
FROM known ANTI JOIN read_timeoff USING (agent_id)
UNION ALL
SELECT 'unmatched_pair', side, 'call_id+transcript_id', count(call_id)
FROM (VALUES ('calls'), ('transcripts')) AS sides(side)
LEFT JOIN unmatched_pairs USING (side) GROUP BY side
UNION ALL
SELECT 'grid_gap', 'daily_labels', 'agent_id+label_date', count(label_date)
FROM (
    SELECT agent_id, unnest((SELECT list(DISTINCT label_date) FROM read_daily_labels)) AS label_date
    FROM known
) ANTI JOIN read_daily_labels USING (agent_id, label_date)
