-- The cleaned calls after each one's latest valid correction.
-- uses: clean_agents, clean_calls
WITH winners AS (
    FROM call_corrections
    WHERE call_id >= 1 AND (change_type = 'delete' OR (
        change_type = 'upsert' AND call_date IS NOT NULL
        AND agent_id IN (SELECT agent_id FROM clean_agents)
        AND duration_seconds >= 120 AND acw_seconds >= 30 AND hold_seconds >= 0
        AND transfer_count BETWEEN 0 AND 3))
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * EXCLUDE (row_no), 'unchanged' AS origin FROM clean_calls ANTI JOIN winners USING (call_id)
UNION ALL
SELECT call_id, w.agent_id, w.call_date, w.duration_seconds, w.acw_seconds, w.hold_seconds,
    w.transfer_count, c.transcript_id, if(c.row_no IS NULL, 'inserted', 'updated')
FROM winners w LEFT JOIN clean_calls c USING (call_id) WHERE change_type = 'upsert'
