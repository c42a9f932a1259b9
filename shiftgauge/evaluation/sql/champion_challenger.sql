-- Each pair of models on their shared agent-days.
-- uses: usable_predictions
WITH single AS (
    FROM usable_predictions QUALIFY row_number() OVER (
        PARTITION BY model, agent_id, metric_date
        ORDER BY probability DESC, predicted DESC, actual DESC) = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_rows,
    count(*) FILTER (a.predicted = actual AND b.predicted != actual) AS only_a_right,
    count(*) FILTER (b.predicted = actual AND a.predicted != actual) AS only_b_right,
    avg((a.probability - actual) ** 2) AS brier_a, avg((b.probability - actual) ** 2) AS brier_b
FROM single a JOIN single b USING (agent_id, metric_date, actual)
WHERE a.model < b.model GROUP BY ALL
