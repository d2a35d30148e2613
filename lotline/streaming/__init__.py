"""Structured Streaming jobs: notification dedup, hourly intake counts, file-arrival ingestion."""
