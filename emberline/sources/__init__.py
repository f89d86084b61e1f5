"""Schemas, readers and parsers for converting each collector's output into telemetry."""
