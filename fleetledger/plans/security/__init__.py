"""Exposure of devices to security advisories."""
