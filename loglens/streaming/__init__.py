"""Structured Streaming versions of the reports and of the records table."""
