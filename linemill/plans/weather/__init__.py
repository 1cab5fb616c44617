"""Fixed-width hourly weather observations: ingestion, summaries, time series and models."""
