-- Every screened value of the cleaned tables with its column's unrounded fences.
-- uses: column_rules, filled_rows, kept_rows
WITH screened AS (
    SELECT table_name, column_name, row_no,
        if(column_name LIKE '%score', v[column_name]::DOUBLE, round_even(v[column_name]::DOUBLE, 0))
            AS value
    FROM filled_rows
    JOIN kept_rows USING (table_name, row_no)
    JOIN column_rules USING (table_name)
    WHERE kind = 'number' AND allowed IS NULL
), quartiles AS (
    SELECT table_name, column_name,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM screened GROUP BY ALL
)
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
    low - value > 1e-9 OR value - high > 1e-9 AS is_outlier
FROM screened JOIN quartiles USING (table_name, column_name)
