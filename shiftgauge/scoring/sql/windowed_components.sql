-- The rounded components of each agent under every window.
-- uses: scaled_factors
SELECT agent_id, window_rows, component,
    round_even(round(avg(scaled_value) * 100, 7), 0) / 100 AS score
FROM scaled_factors GROUP BY ALL
