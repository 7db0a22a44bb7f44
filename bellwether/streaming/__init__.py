"""Structured Streaming jobs that keep tables current as feed files arrive."""
