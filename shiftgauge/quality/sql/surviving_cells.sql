-- The cells of the rows that are complete and first under every key.
-- uses: read_cells, row_screening
SELECT table_name, row_no, column_name, kind, value
FROM read_cells JOIN row_screening USING (table_name, row_no) WHERE reason IS NULL
