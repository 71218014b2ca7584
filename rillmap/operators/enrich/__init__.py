"""Enrich graph nodes with catalog metadata and telemetry."""
