-- The profile of each run's scores.
-- uses: sound_scores
SELECT run_id, count(*) AS row_count,
    round_even(round(avg(risk_score) * 1e6, 6), 0) / 1e6 AS mean_score,
    round_even(round(stddev_pop(risk_score) * 1e6, 6), 0) / 1e6 AS sd_score,
    round_even(round(min(risk_score) * 1e6, 6), 0) / 1e6 AS min_score,
    round_even(round(quantile_cont(risk_score, 0.25) * 1e6, 6), 0) / 1e6 AS p25,
    round_even(round(median(risk_score) * 1e6, 6), 0) / 1e6 AS median_score,
    round_even(round(quantile_cont(risk_score, 0.75) * 1e6, 6), 0) / 1e6 AS p75,
    round_even(round(max(risk_score) * 1e6, 6), 0) / 1e6 AS max_score,
    round_even(round(avg((level_rank = 1)::INTEGER) * 1e6, 6), 0) / 1e6 AS low_share,
    round_even(round(avg((level_rank = 2)::INTEGER) * 1e6, 6), 0) / 1e6 AS moderate_share,
    round_even(round(avg((level_rank = 3)::INTEGER) * 1e6, 6), 0) / 1e6 AS high_share
FROM sound_scores GROUP BY run_id
