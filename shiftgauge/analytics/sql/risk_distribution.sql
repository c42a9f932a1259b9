-- Agents per review level.
-- uses: default_scores
SELECT risk_level, level_order, count(agent_id) AS agent_count,
    round_even(round(100 * count(agent_id) / sum(count(agent_id)) OVER () * 100, 7), 0) / 100
        AS percentage
FROM (VALUES ('Low', 1), ('Moderate', 2), ('High', 3)) AS levels(risk_level, level_order)
LEFT JOIN default_scores USING (risk_level) GROUP BY risk_level, level_order
