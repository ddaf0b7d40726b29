"""Structured Streaming jobs that process the feed of incoming readings."""
