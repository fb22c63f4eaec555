"""Structured Streaming jobs for cleaning and loading data."""
