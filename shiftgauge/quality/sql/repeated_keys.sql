-- The key values on more than one raw row.
-- uses: row_keys
SELECT table_name, key_name, key_value, count(*) AS row_count,
    count(DISTINCT content) AS version_count,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (
    SELECT *, unnest(key_names) AS key_name, unnest([first_key, second_key]) AS key_value
    FROM row_keys
)
WHERE key_value IS NOT NULL GROUP BY table_name, key_name, key_value HAVING count(*) > 1
