-- Each agent's latest sound score.
-- uses: sound_scores
SELECT agent_id, run_id, metric_date, risk_score, risk_level,
    max(metric_date) FILTER (risk_level = 'High') OVER (PARTITION BY agent_id) AS last_high_date
FROM sound_scores
QUALIFY row_number() OVER (
    PARTITION BY agent_id
    ORDER BY metric_date DESC, run_id DESC, risk_score DESC, level_rank DESC) = 1
