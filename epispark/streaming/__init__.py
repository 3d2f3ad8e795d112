"""Structured Streaming versions of the maintained surveillance tables."""
