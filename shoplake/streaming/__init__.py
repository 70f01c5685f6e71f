"""Structured Streaming versions of the behaviour-event jobs."""
