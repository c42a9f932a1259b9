-- Whether each day's target is ready for training.
-- uses: read_daily_labels, clean_agents
WITH checked AS (
    SELECT agent_id, label_date, synthetic_stress_label AS label, count(*) OVER same AS copies,
        count(DISTINCT synthetic_stress_label) OVER same AS classes
    FROM read_daily_labels SEMI JOIN clean_agents USING (agent_id)
    WHERE label_date IS NOT NULL WINDOW same AS (PARTITION BY agent_id, label_date)
), days AS (
    SELECT label_date, count(*) AS row_count,
        count(*) FILTER (label IS NULL) AS bad_label_rows,
        count(*) FILTER (label = 1) AS positive_rows,
        count(*) FILTER (label = 0) AS negative_rows,
        count(DISTINCT agent_id) FILTER (copies > 1) AS repeated_agents,
        count(DISTINCT agent_id) FILTER (classes = 2) AS conflicting_agents,
        (SELECT count(*) FROM clean_agents) - count(DISTINCT agent_id) FILTER (classes > 0)
            AS unlabelled_agents
    FROM checked GROUP BY label_date
)
SELECT *, greatest(bad_label_rows, repeated_agents, unlabelled_agents) = 0
    AND least(positive_rows, negative_rows) > 0 AS ready
FROM days
