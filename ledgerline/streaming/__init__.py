"""Incremental ingestion of landed orders with Structured Streaming."""
