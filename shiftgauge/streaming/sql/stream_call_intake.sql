-- The earliest complete copy of each call.
-- uses: read_calls
SELECT call_id, * EXCLUDE (call_id) FROM read_calls
WHERE COLUMNS('_id$|^call_date$') IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY call_id)
