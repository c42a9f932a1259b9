-- The outcome of offering every run to an empty store.
-- uses: score_file_violations, drift_report
WITH judged AS (
    SELECT *,
        regexp_replace(run_version, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS version,
        CASE WHEN NOT valid THEN 'bad_scores'
            WHEN baseline_status IN ('missing', 'unreadable') THEN 'bad_baseline'
            WHEN regexp_full_match(version, '[ \pL\pM\pN\pP\pS]+') AND length(version) <= 100
                AND regexp_full_match(dataset_fingerprint, '[0-9a-f]{64}')
                AND list_contains(model_names, best_model) THEN NULL
            ELSE 'bad_manifest' END AS fault
    FROM score_runs JOIN score_file_violations USING (run_id) LEFT JOIN drift_report USING (run_id)
)
SELECT *, coalesce(fault, if(EXISTS (
    FROM judged e
    WHERE e.fault IS NULL AND e.version = j.version
        AND (e.created_at < j.created_at OR (e.created_at = j.created_at AND e.run_id < j.run_id))
), 'version_reused', 'stored')) AS outcome
FROM judged j
