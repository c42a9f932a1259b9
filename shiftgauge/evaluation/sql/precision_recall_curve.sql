-- Precision and recall at every threshold.
-- uses: usable_predictions, confusion_metrics
WITH steps AS (
    SELECT model, row_number() OVER falling AS step_no, probability AS threshold,
        (sum(sum(actual)) OVER falling)::BIGINT AS true_positives,
        (sum(sum(1 - actual)) OVER falling)::BIGINT AS false_positives,
        sum(actual) AS gained, sum(sum(actual)) OVER (PARTITION BY model) AS positives
    FROM usable_predictions SEMI JOIN confusion_metrics USING (model)
    GROUP BY model, probability WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)
)
SELECT * EXCLUDE (gained, positives),
    true_positives / (true_positives + false_positives) AS "precision",
    true_positives / positives AS recall,
    sum("precision" * gained / positives) OVER (PARTITION BY model) AS average_precision
FROM steps
