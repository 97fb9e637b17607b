"""Continuous ingestion of delivered results lines."""
