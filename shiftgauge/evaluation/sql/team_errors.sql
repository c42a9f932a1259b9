-- Mistakes by team.
-- uses: usable_predictions
SELECT model, team, count(*) AS row_count, sum(actual)::BIGINT AS positive_rows,
    count(*) FILTER (predicted > actual) AS false_positives,
    count(*) FILTER (predicted < actual) AS false_negatives,
    round_even(round(avg((predicted = actual)::INTEGER) * 1e6, 6), 0) / 1e6 AS accuracy,
    round_even(round(avg(predicted) FILTER (actual = 1) * 1e6, 6), 0) / 1e6 AS recall
FROM usable_predictions WHERE team IS NOT NULL GROUP BY ALL
