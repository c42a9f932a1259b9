"""Run monitoring: score file validation, baseline drift detection and the versioned run store."""
