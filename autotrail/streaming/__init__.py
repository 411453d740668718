"""Structured Streaming ingestion of the batch-file inbox."""
