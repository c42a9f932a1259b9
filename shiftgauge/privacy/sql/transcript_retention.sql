-- The audit of removing text older than fourteen days.
-- uses: transcript_standing
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS row_count,
    count(*) FILTER (is_due AND NOT is_held) AS texts_removed,
    count(*) FILTER (is_due AND is_held) AS texts_held,
    count(*) FILTER (has_text AND (is_held OR NOT is_due)) AS texts_left
FROM (
    SELECT *, has_text AND max(epoch_us(received_at)) OVER () - epoch_us(received_at)
        > 14 * 86400 * 1000000::BIGINT AS is_due
    FROM transcript_standing
)
GROUP BY ALL
