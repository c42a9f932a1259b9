-- Whether each agent is on hold, and whether it has asked for erasure.
SELECT agent_id, bool_or(request_type = 'erase') AS asked,
    coalesce(last(request_type ORDER BY requested_at, request_id)
        FILTER (request_type IN ('hold', 'release')) = 'hold', false) AS held
FROM privacy_requests WHERE agent_id IS NOT NULL GROUP BY agent_id
