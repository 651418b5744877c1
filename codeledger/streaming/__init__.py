"""Structured Streaming jobs that follow deliveries as they arrive."""
