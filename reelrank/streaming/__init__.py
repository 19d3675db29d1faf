"""Structured Streaming jobs that keep tables current as rating files and rows land."""
