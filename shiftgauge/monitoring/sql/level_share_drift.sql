-- Each level's share in a run and in its baseline.
-- uses: score_distribution, drift_report
WITH shares AS (
    SELECT run_id, TRY_CAST(baseline_json AS JSON) AS baseline,
        unnest(['Low', 'Moderate', 'High']) AS risk_level,
        unnest([low_share, moderate_share, high_share]) AS share
    FROM score_runs JOIN score_distribution USING (run_id) JOIN drift_report USING (run_id)
    WHERE baseline_status = 'compared'
), fields AS (
    SELECT *, json_extract(baseline, '$.score_distribution.risk_level_shares.' || risk_level) AS was
    FROM shares
)
SELECT run_id, risk_level, share,
    if(json_type(was) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(was AS DOUBLE), 0)
        AS baseline_share,
    round(abs(share - baseline_share), 6) AS share_delta, share_delta > 0.2 AS shifted
FROM fields
