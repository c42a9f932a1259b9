-- The score rows that can be analysed.
SELECT *, list_position(['Low', 'Moderate', 'High'], risk_level) AS level_rank
FROM past_scores
WHERE agent_id IS NOT NULL AND metric_date IS NOT NULL AND risk_level IN ('Low', 'Moderate', 'High')
    AND isfinite(COLUMNS('_score$')) AND COLUMNS('_score$') BETWEEN 0 AND 100
