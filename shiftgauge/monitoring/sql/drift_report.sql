-- Each run against its baseline.
-- uses: score_distribution
WITH parsed AS (
    SELECT *, TRY_CAST(baseline_json AS JSON) AS baseline
    FROM score_runs JOIN score_distribution USING (run_id)
), fields AS (
    SELECT *,
        [if(json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(field AS DOUBLE), NULL)
            FOR field IN json_extract(baseline, [
                '$.score_distribution.mean',
                '$.score_distribution.risk_level_shares.Low',
                '$.score_distribution.risk_level_shares.Moderate',
                '$.score_distribution.risk_level_shares.High'])] AS was,
        [sha256(coalesce(array_to_string(list_sort(names), chr(10)), ''))
            FOR names IN [feature_columns, score_columns]] AS hashes
    FROM parsed
), deltas AS (
    SELECT run_id,
        CASE WHEN baseline_json IS NULL THEN if(initialize_baseline, 'created', 'missing')
            WHEN json_type(baseline, '$.schema') = 'OBJECT' AND was[1] IS NOT NULL THEN 'compared'
            ELSE 'unreadable' END AS baseline_status,
        [name FOR name, place IN ['agent_day_features', 'risk_scores']
            IF hashes[place] IS DISTINCT FROM
                json_extract_string(baseline, '$.schema.' || name || '.columns_sha256')]
            AS schema_changes,
        round(abs(mean_score - was[1]), 6) AS mean_delta,
        round(greatest(
            abs(low_share - coalesce(was[2], 0)),
            abs(moderate_share - coalesce(was[3], 0)),
            abs(high_share - coalesce(was[4], 0))), 6) AS max_share_delta
    FROM fields
)
SELECT *, if(len(schema_changes) > 0, ['schema_changed'], [])
    || if(mean_delta > 10, ['mean_score_shift'], [])
    || if(max_share_delta > 0.2, ['risk_level_share_shift'], []) AS alerts
FROM deltas WHERE baseline_status = 'compared'
UNION ALL
SELECT run_id, baseline_status, [], 0, 0, [] FROM deltas WHERE baseline_status = 'created'
UNION ALL
SELECT run_id, baseline_status, NULL, NULL, NULL, NULL
FROM deltas WHERE baseline_status IN ('missing', 'unreadable')
