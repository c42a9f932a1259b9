-- The predictions that can be evaluated.
FROM past_predictions
WHERE actual IN (0, 1) AND predicted IN (0, 1) AND probability BETWEEN 0 AND 1
    AND isfinite(probability)
