-- The cells of the accepted uploads.
-- uses: parsed_uploads, missing_spellings
WITH numbered AS (
    SELECT *, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
    FROM parsed_uploads WHERE status = 'accepted'
), cells AS (
    SELECT upload_id, record_no, unnest(header) AS column_name, feed, unnest(record) AS field
    FROM numbered
)
SELECT * EXCLUDE (field), if(field IN (FROM missing_spellings), NULL, field) AS cell FROM cells
