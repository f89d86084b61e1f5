"""Structured Streaming jobs over the live telemetry feed."""
