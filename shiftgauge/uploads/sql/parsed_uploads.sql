-- Every upload split into a header and records, with its status.
-- uses: column_rules
WITH texts AS (
    SELECT *, regexp_replace(coalesce(content, ''), '^\x{FEFF}', '') || chr(10) AS text FROM uploads
), split AS (
    SELECT *,
        regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n]*)[,\r\n])*') AS is_well_quoted,
        [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            FOR line IN regexp_extract_all(text, '((?:"[^"]*"|[^"\r\n])*)[\r\n]', 1) IF line != '']
            AS lines,
        (SELECT list(column_name) FROM column_rules WHERE table_name = feed) AS declared
    FROM texts
)
SELECT upload_id, uploaded_at, site, feed, declared, lines[1] AS header, lines[2:] AS records,
    CASE
        WHEN declared IS NULL THEN 'unknown_feed'
        WHEN NOT is_well_quoted THEN 'malformed'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN list_max([len(line) FOR line IN lines]) > list_unique(lines[1]) THEN 'malformed'
        WHEN NOT list_has_all(lines[1], declared) THEN 'missing_columns'
        ELSE 'accepted'
    END AS status
FROM split
