"""Structured Streaming jobs that incrementally update tables, forecasts and the online model."""
