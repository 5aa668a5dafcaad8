"""Reconcile network-asset inventories on Apache Spark."""

__version__ = "0.1.0"
