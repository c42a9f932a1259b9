-- The faults in each model's predictions.
WITH flagged AS (
    SELECT *, coalesce(actual NOT IN (0, 1), true) AS bad_actual,
        coalesce(predicted NOT IN (0, 1), true) AS bad_predicted,
        coalesce(isnan(probability) OR probability < 0 OR probability > 1, true) AS bad_probability,
        NOT (bad_actual OR bad_predicted OR bad_probability) AS is_usable,
        row_number() OVER (PARTITION BY model, agent_id, metric_date) AS copy_no
    FROM past_predictions
)
SELECT model, count(*) AS row_count, count(*) FILTER (bad_actual) AS bad_actual_rows,
    count(*) FILTER (bad_predicted) AS bad_predicted_rows,
    count(*) FILTER (bad_probability) AS bad_probability_rows,
    count(*) FILTER (is_usable) AS usable_rows,
    count(*) FILTER (copy_no = 2) AS repeated_agent_days,
    count(DISTINCT actual) FILTER (is_usable) = 2 AS both_classes,
    bool_and(is_usable) AND both_classes AS valid
FROM flagged GROUP BY model
