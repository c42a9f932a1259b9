-- The points that each factor adds.
-- uses: scaled_factors
SELECT agent_id, factor, component, input_value,
    if(f.scaled_value <= 1e-9, 0, f.scaled_value) AS scaled_value,
    if(f.points <= 1e-9, 0, f.points) AS points
FROM scaled_factors f WHERE window_rows = 7
