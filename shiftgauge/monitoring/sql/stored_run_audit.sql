-- The record of each stored run, and what is stored with it.
-- uses: offered_runs, operations_job
SELECT version AS run_version, run_id, make_timestamp(epoch_us(created_at)) AS created_at,
    quality_status, stored_rows, dataset_fingerprint, best_model, health,
    (SELECT count(*) FROM past_scores s WHERE s.run_id = r.run_id) AS score_rows,
    (SELECT count(*) FROM (SELECT DISTINCT unnest(model_names))) AS model_count,
    true AS is_whole
FROM offered_runs r JOIN operations_job USING (run_id, outcome) WHERE outcome = 'stored'
