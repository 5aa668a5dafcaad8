"""Fault injection helper that fails a job after an output is written but before it is published."""

from contextlib import contextmanager
from unittest import mock

import pytest

from fleetledger.folders import publishing


@contextmanager
def stopped_before(target_part, module="fleetledger.sinks.stored_table"):
    """Inject a failure just before ``module`` publishes a path containing ``target_part``.

    Asserts that the wrapped block raises the injected error.
    """

    @contextmanager
    def publish_with_failure(spark, target):
        with publishing(spark, target) as staging_path:
            yield staging_path
            if target_part in target:
                raise OSError("stopped on purpose")

    with mock.patch(f"{module}.publishing", publish_with_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
