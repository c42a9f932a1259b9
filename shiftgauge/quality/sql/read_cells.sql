-- Every declared cell of the raw feeds with its class and, if it is valid, its value as text.
-- uses: column_rules, missing_spellings
WITH texts AS (
    SELECT 'agents' AS table_name, COLUMNS(*)::VARCHAR FROM agents
    UNION ALL BY NAME SELECT 'timeoff' AS table_name, COLUMNS(*)::VARCHAR FROM timeoff
    UNION ALL BY NAME SELECT 'calls' AS table_name, COLUMNS(*)::VARCHAR FROM calls
    UNION ALL BY NAME SELECT 'transcripts' AS table_name, COLUMNS(*)::VARCHAR FROM transcripts
    UNION ALL BY NAME SELECT 'daily_labels' AS table_name, COLUMNS(*)::VARCHAR FROM daily_labels
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
), trimmed AS (
    SELECT *, regexp_replace(cell, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS bare
    FROM cells JOIN column_rules USING (table_name, column_name)
), parsed AS (
    SELECT *, cell IS NULL OR cell IN (FROM missing_spellings) AS is_missing, CASE
        WHEN kind IN ('id', 'text') THEN nullif(bare, '')
        WHEN kind = 'number'
            AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND abs(TRY_CAST(bare AS DOUBLE)) < 1e12
            THEN (TRY_CAST(bare AS DOUBLE) + 0.0)::VARCHAR
        WHEN kind = 'date'
            AND regexp_full_match(bare, '\d{8}|\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND bare NOT LIKE '0000%'
            THEN try_strptime(left(replace(bare, '-', ''), 8), '%Y%m%d')::DATE::VARCHAR
        WHEN kind = 'flag' AND lower(bare) IN ('true', '1', 'yes', 'y') THEN 'true'
        WHEN kind = 'flag' AND lower(bare) IN ('false', '0', 'no', 'n') THEN 'false'
    END AS reading
    FROM trimmed
)
SELECT table_name, row_no::BIGINT AS row_no, column_name, kind, cell,
    CASE
        WHEN is_missing THEN 'missing'
        WHEN reading IS NULL THEN if(kind = 'text', 'blank', 'unreadable')
        WHEN TRY_CAST(reading AS DOUBLE) < minimum OR TRY_CAST(reading AS DOUBLE) > maximum
            OR NOT list_contains(allowed, reading) THEN 'out_of_range'
        ELSE 'valid'
    END AS class,
    if(class = 'valid', reading, NULL) AS value
FROM parsed
