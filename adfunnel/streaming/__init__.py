"""Incremental ingestion of newly landed log files with Structured Streaming."""
