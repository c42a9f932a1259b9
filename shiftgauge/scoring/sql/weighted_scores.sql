-- Each agent's components, contributions, score and level under every window and weighting.
-- uses: windowed_components
WITH weightings(scenario, weights) AS (VALUES
    ('default', [0.40, 0.20, 0.25, 0.15]),
    ('equal', [0.25, 0.25, 0.25, 0.25]),
    ('workload_only', [1, 0, 0, 0]),
    ('light_recovery', [0.30, 0.30, 0.30, 0.10]),
    ('no_recovery', [0.45, 0.25, 0.30, 0])
), shares AS (
    SELECT scenario, unnest(weights) AS weight, generate_subscripts(weights, 1) AS place,
        unnest(['workload', 'efficiency_friction', 'tone', 'recovery_context']) || '_score'
            AS component
    FROM weightings
), weighed AS (
    SELECT agent_id, window_rows, scenario, list(score ORDER BY place) AS components,
        list(round_even(round(score * weight * 100, 7), 0) / 100 ORDER BY place) AS contributions
    FROM windowed_components JOIN shares USING (component) GROUP BY ALL
)
SELECT *, round(least(list_sum(contributions), 100), 2) AS risk_score,
    CASE WHEN risk_score < 35 THEN 'Low' WHEN risk_score < 65 THEN 'Moderate' ELSE 'High' END
        AS risk_level
FROM weighed
