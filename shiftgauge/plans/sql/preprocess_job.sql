-- The totals of the quality report.
-- uses: read_rows, kept_rows, rejected_rows, cell_fault_report, imputation_report
-- uses: iqr_outlier_report, relationship_report
WITH items AS (
    SELECT table_name, 1 AS given FROM read_rows
    UNION ALL BY NAME SELECT table_name, 1 AS kept FROM kept_rows
    UNION ALL BY NAME SELECT table_name, 1 AS removed, 1 AS fixed FROM rejected_rows
    UNION ALL BY NAME
    SELECT table_name, unreadable_cells + out_of_range_cells AS fixed FROM cell_fault_report
    UNION ALL BY NAME SELECT table_name, filled_cells AS fixed FROM imputation_report
    UNION ALL BY NAME SELECT table_name, outlier_count FROM iqr_outlier_report
), totals AS (
    SELECT coalesce(i.table_name, 'total') AS table_name, count(given) AS input_rows,
        count(kept) AS output_rows, count(removed) AS removed_rows,
        sum(fixed)::BIGINT AS corrections, sum(outlier_count)::BIGINT AS outliers_reported,
        CASE WHEN i.table_name IS NULL THEN (
            SELECT sum(amount)::BIGINT FROM relationship_report WHERE check_name NOT LIKE '%removed'
        ) END AS relationship_warnings
    FROM items i GROUP BY ROLLUP (i.table_name)
)
SELECT *, CASE sign(corrections + outliers_reported + relationship_warnings)
    WHEN 0 THEN 'passed' WHEN 1 THEN 'passed_with_warnings' END AS status
FROM totals
