"""Loads and alerts as Structured Streaming jobs that commit to the warehouse."""
