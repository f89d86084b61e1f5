"""Rack telemetry analyses, each implemented as a DataFrame transformation."""
