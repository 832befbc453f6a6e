"""Structured Streaming jobs over a folder where quote extract files land."""
