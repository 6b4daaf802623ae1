"""Structured Streaming versions of audit, change capture and replication."""
