"""Data tests, health checks, quarantine, reconciliation and the payload schema registry."""
