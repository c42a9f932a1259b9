-- The ranked models with their headline metrics, without the JSON form of those.
-- uses: confusion_metrics, probability_metrics, calibration_table
WITH gaps AS (
    SELECT model, sum(row_count * abs(mean_probability - positive_rate)) / sum(row_count) AS gap
    FROM calibration_table GROUP BY model
)
SELECT model, accuracy, balanced_accuracy, "precision", recall, f1, roc_auc, brier_score,
    round_even(round(gap * 1e6, 6), 0) / 1e6 AS expected_calibration_error,
    (row_number() OVER (ORDER BY balanced_accuracy DESC, model))::INTEGER AS place,
    place = 1 AS is_best
FROM confusion_metrics JOIN probability_metrics USING (model) JOIN gaps USING (model)
