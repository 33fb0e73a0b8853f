"""Incremental jobs on Structured Streaming, and the versioned tables they upsert into."""
