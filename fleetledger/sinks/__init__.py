"""Atomic writers that never overwrite existing output."""
