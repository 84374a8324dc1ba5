"""Models fitted to the readings: baselines, corrections, forecasts and peer groups."""
