"""Structured Streaming jobs that process the available input and exit, or keep running in watch mode."""
