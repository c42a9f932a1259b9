-- Moves between levels from run to run.
-- uses: sound_scores
WITH kept AS (
    FROM sound_scores QUALIFY row_number() OVER (
        PARTITION BY run_id, agent_id ORDER BY risk_score DESC, level_rank DESC) = 1
)
SELECT later.run_id, earlier.risk_level AS from_level, later.risk_level AS to_level,
    count(*) AS agent_count, avg(earlier.risk_score) AS mean_score_before,
    avg(later.risk_score) AS mean_score_after
FROM kept later
ASOF JOIN kept earlier ON later.agent_id = earlier.agent_id AND later.run_id > earlier.run_id
GROUP BY ALL
