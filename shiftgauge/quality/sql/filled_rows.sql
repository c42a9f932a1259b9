-- The surviving rows with their gaps filled, as a map from column name to text.
-- uses: surviving_cells, imputation_report
SELECT table_name, row_no,
    map(list(column_name), list(coalesce(value, number_value::VARCHAR, text_value))) AS v
FROM surviving_cells LEFT JOIN imputation_report USING (table_name, column_name)
GROUP BY table_name, row_no
