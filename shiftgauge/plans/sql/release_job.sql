-- The amounts of a release's receipt.
-- uses: preprocess_job, agent_day_features, default_scores, risk_distribution
WITH figures AS (
    SELECT corrections, outliers_reported, relationship_warnings,
        (SELECT count(*) FROM agent_day_features) AS feature_rows,
        (SELECT count(*) FROM default_scores) AS score_rows,
        (SELECT count(DISTINCT team) FROM default_scores) AS team_rows
    FROM preprocess_job WHERE table_name = 'total'
), implied AS (
    SELECT *, (score_rows + 3) // 4 AS test_agents, score_rows - test_agents AS train_agents,
        0 AS overlapping_agents, score_rows AS stored_score_rows, 3 AS stored_models,
        0 AS failed_health_checks, 0 AS alerts
    FROM figures
)
FROM implied UNPIVOT (amount FOR item IN (COLUMNS(*)))
UNION ALL
SELECT unnest(['input_rows.', 'cleaned_rows.']) || table_name, unnest([input_rows, output_rows])
FROM preprocess_job WHERE table_name != 'total'
UNION ALL
SELECT 'level.' || risk_level, agent_count FROM risk_distribution
