"""Readers and writers for input tables, CSV files, and persisted tables and models."""
