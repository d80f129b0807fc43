"""Structured Streaming versions of the counting and loading jobs."""
