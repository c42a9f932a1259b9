-- The agents that the default search finds, in both orders.
-- uses: default_scores
SELECT agent_id, name, team, role, risk_score, risk_level,
    row_number() OVER (ORDER BY risk_score DESC, agent_id) AS risk_position,
    row_number() OVER (ORDER BY name, agent_id) AS name_position,
    name || ' — ID ' || agent_id AS picker_label
FROM default_scores WHERE regexp_matches(name, '(?i)lé|mi|7$') OR agent_id::VARCHAR LIKE '%7'
