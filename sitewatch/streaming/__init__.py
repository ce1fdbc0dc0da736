"""Structured Streaming jobs: message decoding, live features, alerts and serving tables."""
