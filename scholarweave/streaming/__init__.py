"""Structured Streaming jobs that process directories of incoming files."""
