"""Structured Streaming versions of the mention and headline jobs."""
