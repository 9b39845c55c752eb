"""Structured Streaming jobs: subscription, mirrored ingestion, cleaning and downsampling."""
