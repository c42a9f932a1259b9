-- The verdict on every upload.
-- uses: parsed_uploads
SELECT upload_id, status, len(records) AS record_count, len(header)::INTEGER AS column_count,
    sha256(array_to_string(list_sort(header), chr(10))) AS columns_sha256,
    list_sort([name FOR name IN declared IF NOT list_contains(header, name)]) AS missing_required,
    list_sort([name FOR name IN header IF NOT list_contains(declared, name)]) AS extra_columns
FROM parsed_uploads WHERE status IN ('accepted', 'missing_columns')
UNION ALL BY NAME
SELECT upload_id, status FROM parsed_uploads WHERE status NOT IN ('accepted', 'missing_columns')
