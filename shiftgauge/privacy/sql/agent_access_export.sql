-- The rows that each agent who asked for access gets from every table.
WITH sole_owners AS (
    SELECT DISTINCT call_id, transcript_id, agent_id FROM calls c
    WHERE call_id >= 1 AND transcript_id >= 1
        AND NOT EXISTS (FROM calls o WHERE o.call_id = c.call_id AND o.agent_id != c.agent_id)
        AND NOT EXISTS (
            FROM calls o WHERE o.transcript_id = c.transcript_id AND o.agent_id != c.agent_id)
)
SELECT requester AS agent_id,
    (SELECT count(*) FROM agents t WHERE t.agent_id = requester) AS agents_rows,
    (SELECT count(*) FROM timeoff t WHERE t.agent_id = requester) AS timeoff_rows,
    (SELECT count(*) FROM calls t WHERE t.agent_id = requester) AS calls_rows,
    (SELECT count(*) FROM transcripts JOIN sole_owners t USING (call_id, transcript_id)
        WHERE t.agent_id = requester) AS transcripts_rows,
    (SELECT count(*) FROM daily_labels t WHERE t.agent_id = requester) AS daily_labels_rows,
    (SELECT count(*) FROM call_corrections t WHERE t.agent_id = requester) AS call_corrections_rows,
    (SELECT count(*) FROM past_predictions t WHERE t.agent_id = requester) AS past_predictions_rows,
    (SELECT count(*) FROM past_scores t WHERE t.agent_id = requester) AS past_scores_rows,
    (SELECT count(*) FROM transcripts
        JOIN (SELECT DISTINCT call_id, agent_id FROM calls WHERE call_id >= 1) t USING (call_id)
        ANTI JOIN sole_owners USING (call_id, transcript_id, agent_id)
        WHERE t.agent_id = requester) AS transcripts_withheld
FROM (
    SELECT DISTINCT agent_id AS requester FROM privacy_requests
    WHERE request_type = 'access' AND agent_id IS NOT NULL
)
