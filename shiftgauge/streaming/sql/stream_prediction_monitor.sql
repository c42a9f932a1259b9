-- Prediction figures per model and day.
-- uses: usable_predictions
SELECT model, metric_date, count(actual) AS usable_rows,
    min(total) - count(actual) AS unusable_rows,
    avg(probability) AS mean_probability, avg(actual) AS positive_rate,
    avg(predicted) AS flagged_rate, avg(abs(predicted - actual)) AS error_rate,
    avg((probability - actual) ** 2) AS brier_score
FROM (SELECT model, metric_date, count(*) AS total FROM past_predictions GROUP BY ALL)
LEFT JOIN usable_predictions USING (model, metric_date) GROUP BY model, metric_date
