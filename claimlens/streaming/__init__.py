"""Structured Streaming jobs over arriving claim deliveries."""
