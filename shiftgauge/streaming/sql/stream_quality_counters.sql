-- The faults of the call feed per hour of arrival.
-- uses: read_calls, read_cells
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
    count(DISTINCT row_no) AS row_count,
    count(DISTINCT row_no) FILTER (kind IN ('id', 'date') AND class != 'valid') AS keyless_rows,
    count(*) FILTER (class = 'missing') AS missing_cells,
    count(*) FILTER (class = 'unreadable') AS unreadable_cells,
    count(*) FILTER (class = 'out_of_range') AS out_of_range_cells,
    count(DISTINCT row_no) FILTER (make_timestamp(epoch_us(received_at))::DATE - r.call_date > 1)
        AS late_rows
FROM calls JOIN read_calls r USING (row_no) JOIN read_cells USING (row_no)
WHERE table_name = 'calls' GROUP BY ALL
