"""Structured Streaming jobs that update stored tables as new files arrive."""
