-- Each run's outcome and health.
-- uses: offered_runs, run_health_checks
SELECT run_id, outcome, if(outcome = 'stored', row_count, 0) AS stored_rows,
    CASE WHEN outcome != 'stored' THEN NULL
        WHEN run_id NOT IN (SELECT run_id FROM run_health_checks WHERE NOT passed)
            AND len(alerts) = 0 THEN 'healthy'
        ELSE 'review' END AS health
FROM offered_runs
