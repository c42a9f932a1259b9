-- Every raw row with the reason, if any, for which it is dropped before gaps are filled.
-- uses: row_keys
WITH originals AS (
    FROM row_keys WHERE is_complete
    QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, content, extra)
), by_first_key AS (
    FROM originals QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, first_key)
), by_both_keys AS (
    FROM by_first_key
    QUALIFY second_key IS NULL OR row_no = min(row_no) OVER (PARTITION BY table_name, second_key)
)
SELECT table_name, row_no,
    CASE
        WHEN NOT r.is_complete THEN 'missing_required'
        WHEN o.content IS NULL THEN 'exact_duplicate'
        WHEN k.content IS NULL THEN 'duplicate_key'
    END AS reason
FROM row_keys r
LEFT JOIN originals o USING (table_name, row_no)
LEFT JOIN by_both_keys k USING (table_name, row_no)
