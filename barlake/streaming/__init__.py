"""Structured Streaming versions of the landing-side jobs."""
