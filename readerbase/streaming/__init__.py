"""Structured Streaming jobs that incrementally update tables as feed files arrive."""
