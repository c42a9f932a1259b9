-- ROC AUC from the rank sum of the positives, Brier score and log loss.
-- uses: usable_predictions
WITH ranked AS (
    SELECT *, if(actual = 1, probability, 1 - probability) AS chance,
        rank() OVER (PARTITION BY model ORDER BY probability)
            + (count(*) OVER (PARTITION BY model, probability) - 1) / 2 AS mid_rank
    FROM usable_predictions
), sums AS (
    SELECT model, count(*) AS n, sum(actual) AS p, sum(actual * mid_rank) AS rank_sum,
        avg((probability - actual) ** 2) AS brier,
        avg(-ln(least(greatest(chance, 2.0 ** (-52)), 1 - 2.0 ** (-52)))) AS loss
    FROM ranked GROUP BY model HAVING count(DISTINCT actual) = 2
)
SELECT model, n AS row_count,
    round_even(round((rank_sum - p * (p + 1) / 2) / p / (n - p) * 1e6, 6), 0) / 1e6 AS roc_auc,
    round_even(round(brier * 1e6, 6), 0) / 1e6 AS brier_score,
    round_even(round(loss * 1e6, 6), 0) / 1e6 AS log_loss
FROM sums
