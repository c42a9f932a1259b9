-- Confusion counts and rates.
-- uses: usable_predictions
WITH counts AS (
    SELECT model, count(*) AS n,
        count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
        count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (actual = 1 AND predicted = 1) AS tp
    FROM usable_predictions GROUP BY model HAVING count(DISTINCT actual) = 2
)
SELECT model, n AS row_count, tn AS true_negative, fp AS false_positive, fn AS false_negative,
    tp AS true_positive,
    round_even(round((tp + tn) / n * 1e6, 6), 0) / 1e6 AS accuracy,
    round_even(round((tp / (tp + fn) + tn / (tn + fp)) / 2 * 1e6, 6), 0) / 1e6 AS balanced_accuracy,
    round_even(round(tp / greatest(tp + fp, 1) * 1e6, 6), 0) / 1e6 AS "precision",
    round_even(round(tp / (tp + fn) * 1e6, 6), 0) / 1e6 AS recall,
    round_even(round(2 * tp / (2 * tp + fp + fn) * 1e6, 6), 0) / 1e6 AS f1
FROM counts
