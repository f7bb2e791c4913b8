"""Structured Streaming jobs: user dimension sync, event enrichment, topic landing, windows."""
