-- The id pairs on one side only.
WITH pairs AS (
    SELECT call_id, transcript_id, side, count(*) AS row_count
    FROM (
        SELECT call_id, transcript_id, 'calls' AS side FROM calls
        UNION ALL SELECT call_id, transcript_id, 'transcripts' FROM transcripts
    )
    WHERE call_id >= 1 AND transcript_id >= 1 GROUP BY ALL
)
SELECT *,
    count(DISTINCT side) OVER (PARTITION BY call_id) = 2 AS call_id_elsewhere,
    count(DISTINCT side) OVER (PARTITION BY transcript_id) = 2 AS transcript_id_elsewhere
FROM pairs QUALIFY count(*) OVER (PARTITION BY call_id, transcript_id) = 1
