-- The read values of every raw row, as a map from column name to text.
-- uses: read_cells
SELECT table_name, row_no, map(list(column_name), list(value)) AS v
FROM read_cells GROUP BY table_name, row_no
