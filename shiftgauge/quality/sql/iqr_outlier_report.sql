-- Quartile fences and outlier counts.
-- uses: fenced_values
SELECT table_name, column_name,
    round_even(round(min(f.q1) * 1e4, 7), 0) / 1e4 AS q1,
    round_even(round(min(f.q3) * 1e4, 7), 0) / 1e4 AS q3,
    round_even(round(min(f.q3 - f.q1) * 1e4, 7), 0) / 1e4 AS iqr,
    round_even(round(min(low) * 1e4, 7), 0) / 1e4 AS lower_bound,
    round_even(round(min(high) * 1e4, 7), 0) / 1e4 AS upper_bound,
    count(*) FILTER (is_outlier) AS outlier_count,
    round_even(round(100 * avg(is_outlier::INTEGER) * 1e4, 7), 0) / 1e4 AS percentage
FROM fenced_values f GROUP BY table_name, column_name
