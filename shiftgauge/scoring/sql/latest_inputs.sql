-- Each agent's latest feature row under every window.
-- uses: windowed_features
FROM windowed_features QUALIFY metric_date = max(metric_date) OVER (PARTITION BY agent_id)
