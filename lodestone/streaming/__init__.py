"""Structured Streaming jobs: upserted totals and exactly-once ingestion."""
