"""Structured Streaming ingestion of claim-line deliveries into Silver."""
