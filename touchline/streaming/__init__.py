"""Structured Streaming jobs over match deliveries."""
