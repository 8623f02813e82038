"""Structured Streaming branches and the application that runs them concurrently."""
