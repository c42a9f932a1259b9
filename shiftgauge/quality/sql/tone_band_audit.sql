-- The implied tone against the delivered label.
-- uses: read_transcripts
WITH banded AS (
    SELECT row_no, sentiment_label,
        CASE WHEN (1 - sentiment_score) / 2 >= 0.75 - 1e-9 THEN 'Negative'
            WHEN (1 - sentiment_score) / 2 >= 0.45 - 1e-9 THEN 'Neutral'
            ELSE 'Positive' END AS tone_band
    FROM read_transcripts WHERE sentiment_score IS NOT NULL
), cells AS (
    SELECT tone_band, unnest(['Positive', 'Neutral', 'Negative']) AS sentiment_label
    FROM (SELECT unnest(['Positive', 'Neutral', 'Negative']) AS tone_band)
)
SELECT tone_band, sentiment_label, count(row_no) AS row_count,
    count(row_no) / nullif(sum(count(row_no)) OVER (PARTITION BY tone_band), 0) AS band_share
FROM cells LEFT JOIN banded USING (tone_band, sentiment_label) GROUP BY tone_band, sentiment_label
