"""Streaming jobs that incrementally update versioned tables from feed rows and API responses."""
