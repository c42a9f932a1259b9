-- Probability against outcome in five bins.
-- uses: usable_predictions
SELECT model, bin, (bin - 1) / 5 AS lower_bound, bin / 5 AS upper_bound, count(*) AS row_count,
    round_even(round(avg(probability) * 1e6, 6), 0) / 1e6 AS mean_probability,
    round_even(round(avg(actual) * 1e6, 6), 0) / 1e6 AS positive_rate
FROM (
    SELECT *, CASE WHEN probability < 0.2 THEN 1 WHEN probability < 0.4 THEN 2
        WHEN probability <= 0.6 THEN 3 WHEN probability < 0.8 THEN 4 ELSE 5 END AS bin
    FROM usable_predictions
)
GROUP BY model, bin
