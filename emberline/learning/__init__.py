"""Machine learning models trained on rack telemetry."""
