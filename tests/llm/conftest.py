"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins to exercise the plans used for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
