-- Every raw row's two keys, whether it has its required values, and its content as text.
-- uses: read_rows, read_agents
SELECT table_name, r.row_no,
    CASE table_name
        WHEN 'agents' THEN ['agent_id']
        WHEN 'timeoff' THEN ['timeoff_id', 'agent_id']
        WHEN 'calls' THEN ['call_id', 'transcript_id']
        WHEN 'transcripts' THEN ['transcript_id', 'call_id']
        ELSE ['agent_id+label_date']
    END AS key_names,
    coalesce(v[key_names[1]], v['agent_id'] || '+' || v['label_date']) AS first_key,
    v[key_names[2]] AS second_key,
    first_key IS NOT NULL AND CASE table_name
        WHEN 'agents' THEN true
        WHEN 'calls' THEN second_key || v['agent_id'] || v['call_date'] IS NOT NULL
        WHEN 'daily_labels' THEN v['synthetic_stress_label'] IS NOT NULL
        ELSE second_key IS NOT NULL
    END AS is_complete,
    list_sort(map_entries(v))::VARCHAR AS content,
    a.site AS extra
FROM read_rows r LEFT JOIN read_agents a ON table_name = 'agents' AND a.row_no = r.row_no
