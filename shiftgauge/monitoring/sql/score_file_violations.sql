-- The faults in each run's score file.
WITH checked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, agent_id) AS copy_no,
        [x FOR x IN [risk_score, workload_score, efficiency_friction_score, tone_score,
            recovery_context_score] IF isfinite(x)] AS finite
    FROM past_scores
)
SELECT run_id, count(copy_no) AS row_count,
    count(copy_no) FILTER (agent_id IS NULL OR len(finite) < 5) AS not_finite_rows,
    count(copy_no) FILTER (list_min(finite) < 0 OR list_max(finite) > 100) AS out_of_range_rows,
    count(copy_no) FILTER (coalesce(risk_level, '') NOT IN ('Low', 'Moderate', 'High'))
        AS unknown_level_rows,
    count(copy_no) FILTER (metric_date IS NULL) AS undated_rows,
    count(agent_id) FILTER (copy_no = 2) AS repeated_agents,
    row_count > 0 AND greatest(
        not_finite_rows, out_of_range_rows, unknown_level_rows, undated_rows, repeated_agents) = 0
        AS valid
FROM score_runs LEFT JOIN checked USING (run_id) GROUP BY run_id
