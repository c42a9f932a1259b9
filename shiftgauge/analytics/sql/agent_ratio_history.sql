-- The recent ratios of the agents under review.
-- uses: agent_day_features, default_scores
WITH ratios AS (
    SELECT agent_id, metric_date, series, ratio,
        avg(ratio) OVER (PARTITION BY metric_date, series) AS everyone_mean,
        ratio - 1 > 1e-9 AS above_baseline
    FROM agent_day_features
    UNPIVOT (ratio FOR series IN (calls_vs_baseline, acw_vs_baseline, duration_vs_baseline))
)
FROM ratios
WHERE metric_date BETWEEN DATE '2026-03-18' AND DATE '2026-03-30'
    AND agent_id IN (SELECT agent_id FROM default_scores WHERE risk_level != 'Low')
