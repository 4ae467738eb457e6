"""Structured Streaming jobs for the trip feed and the live views derived from it."""
