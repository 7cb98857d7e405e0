"""Alarms for ingest consumers and alerts for scheduled tasks."""
