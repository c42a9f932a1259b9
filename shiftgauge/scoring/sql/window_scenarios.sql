-- Scores under other windows.
-- uses: weighted_scores, latest_inputs
SELECT window_rows, agent_id, calls_vs_baseline, risk_score, risk_level
FROM weighted_scores JOIN latest_inputs USING (agent_id, window_rows) WHERE scenario = 'default'
