"""Readers and writers: telemetry tables, listings, extracts, documents and snapshots."""
