-- The columns that cleaning fills, and with what.
-- uses: surviving_cells
WITH commonest AS (
    SELECT table_name, column_name, value AS top
    FROM surviving_cells WHERE kind IN ('text', 'flag') AND value IS NOT NULL
    GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
), gaps AS (
    SELECT table_name, column_name, kind, count(*) - count(value) AS filled_cells,
        median(CASE kind
            WHEN 'number' THEN TRY_CAST(value AS DOUBLE)
            WHEN 'date' THEN TRY_CAST(value AS DATE) - DATE '1970-01-01'
        END) AS middle
    FROM surviving_cells GROUP BY table_name, column_name, kind
)
SELECT table_name, column_name, filled_cells,
    CASE kind WHEN 'number' THEN 'median' WHEN 'date' THEN 'median_date'
        ELSE if(top IS NULL, 'fallback', 'mode') END AS strategy,
    if(kind = 'number', coalesce(middle, 0), NULL) AS number_value,
    CASE kind
        WHEN 'date' THEN (DATE '1970-01-01' + floor(middle)::INTEGER)::VARCHAR
        WHEN 'text' THEN coalesce(top, 'Unknown')
        WHEN 'flag' THEN coalesce(top, 'false')
    END AS text_value
FROM gaps LEFT JOIN commonest USING (table_name, column_name)
WHERE filled_cells > 0 AND (kind != 'date' OR middle IS NOT NULL)
