-- What each score rests on: its window, its calls, and the values that were filled in.
-- uses: default_scores, agent_day_features, surviving_cells, read_calls
-- uses: clean_agents, clean_timeoff, clean_calls, clean_transcripts
WITH window_days AS (
    SELECT agent_id, metric_date AS call_date, recovery_snapshot_date FROM agent_day_features
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY metric_date DESC) <= 7
), gaps AS (
    FROM surviving_cells WHERE value IS NULL
        AND column_name NOT IN ('name', 'team', 'role', 'start_date', 'transcript_text')
), used AS (
    SELECT agent_id,
        c.row_no IN (SELECT row_no FROM gaps WHERE table_name = 'calls')
            OR t.row_no IN (SELECT row_no FROM gaps WHERE table_name = 'transcripts') AS is_filled
    FROM clean_calls c
    JOIN window_days USING (agent_id, call_date) JOIN clean_transcripts t USING (call_id)
), lost AS (
    SELECT DISTINCT agent_id, call_id FROM read_calls JOIN window_days USING (agent_id, call_date)
    ANTI JOIN clean_calls USING (call_id) WHERE call_id IS NOT NULL
), context AS (
    FROM (
        SELECT 'agents' AS table_name, row_no, agent_id FROM clean_agents
        UNION ALL SELECT 'timeoff', row_no, agent_id FROM clean_timeoff
    ) JOIN gaps USING (table_name, row_no)
)
SELECT agent_id, metric_date, risk_score,
    (SELECT min(call_date) FROM window_days w WHERE w.agent_id = s.agent_id) AS window_start,
    ((SELECT max(recovery_snapshot_date) FROM window_days) - metric_date)::INTEGER AS days_behind,
    (SELECT count(*) FROM used u WHERE u.agent_id = s.agent_id) AS calls_used,
    (SELECT count(*) FROM used u WHERE u.agent_id = s.agent_id AND is_filled) AS calls_filled,
    (SELECT count(*) FROM lost l WHERE l.agent_id = s.agent_id) AS calls_lost,
    ARRAY(SELECT column_name FROM context c WHERE c.agent_id = s.agent_id ORDER BY 1)
        AS filled_context
FROM default_scores s
