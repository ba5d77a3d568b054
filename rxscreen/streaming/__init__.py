"""Structured Streaming jobs over the live claim and payment feeds."""
