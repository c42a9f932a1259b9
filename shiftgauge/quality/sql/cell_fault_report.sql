-- The cells of each declared column by class.
-- uses: column_rules, read_cells
SELECT table_name, column_name,
    count(*) FILTER (class = 'missing') AS missing_cells,
    count(*) FILTER (class = 'blank') AS blank_cells,
    count(*) FILTER (class = 'unreadable') AS unreadable_cells,
    count(*) FILTER (class = 'out_of_range') AS out_of_range_cells,
    count(*) FILTER (class = 'valid') AS valid_cells
FROM column_rules LEFT JOIN read_cells USING (table_name, column_name) GROUP BY ALL
