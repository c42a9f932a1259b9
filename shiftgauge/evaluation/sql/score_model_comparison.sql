-- Latest probabilities against latest scores.
-- uses: usable_predictions, stream_latest_scores
WITH latest AS (
    FROM usable_predictions QUALIFY row_number() OVER (
        PARTITION BY model, agent_id ORDER BY metric_date DESC, probability DESC) = 1
), matched AS (
    SELECT model, probability AS p, risk_score / 100 AS s,
        ((probability >= 0.5) = (risk_score >= 35))::INTEGER AS agrees
    FROM latest JOIN stream_latest_scores USING (agent_id)
)
SELECT model, count(*) AS agent_count,
    round_even(round(avg(p) * 1e6, 6), 0) / 1e6 AS mean_probability,
    round_even(round(avg(s) * 1e6, 6), 0) / 1e6 AS mean_score,
    round_even(round(avg(abs(p - s)) * 1e6, 6), 0) / 1e6 AS mean_absolute_gap,
    CASE WHEN count(DISTINCT p) > 1 AND count(DISTINCT s) > 1
        THEN round_even(round(corr(p, s) * 1e6, 6), 0) / 1e6 END AS pearson_r,
    round_even(round(avg(agrees) * 1e6, 6), 0) / 1e6 AS flag_agreement
FROM matched GROUP BY model
