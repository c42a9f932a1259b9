"""Agent-day features: daily call metrics, rolling means and ratios to an agent's own baseline."""
