-- The raw rows that cleaning removes, with the reason.
-- uses: row_screening, read_rows, kept_rows, clean_agents
SELECT table_name, row_no,
    CASE
        WHEN s.reason IS NOT NULL THEN s.reason
        WHEN table_name != 'transcripts'
            AND v['agent_id']::BIGINT NOT IN (SELECT agent_id FROM clean_agents) THEN 'orphan_agent'
        ELSE 'unmatched_pair'
    END AS reason
FROM row_screening s
JOIN read_rows USING (table_name, row_no)
ANTI JOIN kept_rows USING (table_name, row_no)
