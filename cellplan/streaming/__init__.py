"""Structured Streaming jobs: telemetry to curated sliding-window KPIs and dead letters."""
