"""Corpus preparation for language models: filtering, deduplication, scoring and packing."""
