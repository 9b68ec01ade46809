"""Model training, persistence and scoring. The driver collects only statistics and parameters."""
