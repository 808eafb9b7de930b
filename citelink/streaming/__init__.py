"""Structured Streaming jobs over the citation feed."""
