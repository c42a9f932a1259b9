-- The ranked agents of three selections, scored over three rows and with little weight on recovery.
-- uses: agent_day_features, latest_inputs, weighted_scores
WITH published AS (
    SELECT *,
        [round_even(round(x * 10, 8), 0) / 10 FOR x IN [risk_score, list_max(components)]] AS shown
    FROM latest_inputs JOIN weighted_scores USING (agent_id, window_rows)
    WHERE window_rows = 3 AND scenario = 'light_recovery'
), selected AS (
    SELECT 'all' AS preset, * FROM published
    UNION ALL SELECT 'review', * FROM published WHERE risk_level != 'Low'
    UNION ALL SELECT 'desks', * FROM published
    WHERE team IN ('Accounts Desk', 'Returns', 'Atención Plus')
        AND (regexp_matches(name, '(?i)lé|mi|7$') OR agent_id % 10 = 7)
)
SELECT preset, agent_id,
    row_number() OVER (PARTITION BY preset ORDER BY risk_score DESC, agent_id) AS risk_position,
    name, team, role, risk_score, risk_level,
    printf('%s review level (%.1f/100). The largest component is %s at %.1f/100.',
        risk_level, shown[1],
        ['workload', 'efficiency friction', 'customer tone', 'recovery context']
            [list_position(components, list_max(components))],
        shown[2]) AS explanation,
    (SELECT count(*) FROM agent_day_features f WHERE f.agent_id = s.agent_id AND
        (preset != 'review' OR f.metric_date BETWEEN DATE '2026-03-18' AND DATE '2026-03-30'))
        AS history_rows
FROM selected s
