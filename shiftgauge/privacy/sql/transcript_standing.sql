-- Every raw transcript with the standing of the agents it belongs to.
-- uses: request_standing
SELECT t.row_no, t.received_at, t.transcript_text IS NOT NULL AS has_text,
    coalesce(bool_or(s.held), false) AS is_held,
    bool_or(s.asked AND NOT s.held) AS erased, bool_or(s.asked AND s.held) AS blocked
FROM transcripts t
LEFT JOIN calls c ON c.call_id = t.call_id AND c.call_id >= 1
LEFT JOIN request_standing s USING (agent_id)
GROUP BY ALL
