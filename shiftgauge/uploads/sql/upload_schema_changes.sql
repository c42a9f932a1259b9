-- The uploads whose column names differ from their sender's previous file.
-- uses: parsed_uploads
WITH successive AS (
    SELECT *, lag(upload_id) OVER sender AS previous_upload_id, lag(header) OVER sender AS earlier
    FROM parsed_uploads WHERE status IN ('accepted', 'missing_columns')
    WINDOW sender AS (PARTITION BY site, feed ORDER BY uploaded_at, upload_id)
)
SELECT upload_id, site, feed, previous_upload_id,
    list_sort([name FOR name IN header IF NOT list_contains(earlier, name)]) AS added_columns,
    list_sort([name FOR name IN earlier IF NOT list_contains(header, name)]) AS removed_columns
FROM successive WHERE list_sort(header) != list_sort(earlier)
