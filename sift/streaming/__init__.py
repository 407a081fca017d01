"""Structured Streaming versions of the click table, daily engagement,
keyword counts and the run log."""
