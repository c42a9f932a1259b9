-- The evidence of cleaning, one row per feed.
-- uses: preprocess_job, rejected_rows, cell_fault_report, imputation_report, kept_rows
-- uses: surviving_cells
WITH items AS (
    SELECT table_name, reason FROM rejected_rows
    UNION ALL BY NAME
    SELECT table_name, missing_cells, unreadable_cells + out_of_range_cells AS invalid
    FROM cell_fault_report
    UNION ALL BY NAME SELECT table_name, filled_cells AS filled FROM imputation_report
    UNION ALL BY NAME
    SELECT table_name, 1 AS unfilled
    FROM surviving_cells
    SEMI JOIN kept_rows USING (table_name, row_no)
    ANTI JOIN imputation_report USING (table_name, column_name)
    WHERE value IS NULL
)
SELECT table_name, input_rows, output_rows,
    count(*) FILTER (reason = 'missing_required') AS missing_required,
    count(*) FILTER (reason = 'exact_duplicate') AS exact_duplicate,
    count(*) FILTER (reason = 'duplicate_key') AS duplicate_key,
    count(*) FILTER (reason = 'orphan_agent') AS orphan_agent,
    count(*) FILTER (reason = 'unmatched_pair') AS unmatched_pair,
    sum(missing_cells)::BIGINT AS missing_before, sum(invalid)::BIGINT AS invalid_cells,
    coalesce(sum(filled), 0)::BIGINT AS filled_cells, count(unfilled) AS missing_after,
    outliers_reported
FROM preprocess_job JOIN items USING (table_name) GROUP BY ALL
