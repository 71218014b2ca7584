"""Analyses that combine lineage with schemas, telemetry and the audit log."""
