"""Checkpoint the responses a job has processed so that reruns skip them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fleetledger.operators.joins import anti_join, semi_join
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.workspace import materialize


def process_new_responses(
    responses: DataFrame,
    output_dir: str,
    key_columns: Sequence[str],
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call ``process_batch`` with all responses of each ``key_columns`` group that has a new one.

    The checkpoint is written last. If the job stops before then, the same groups are reprocessed,
    so ``process_batch`` must be idempotent: it must overwrite a group's output, not append to it.
    """
    checkpoint = VersionedTable(
        responses.sparkSession, f"{output_dir}/processed_responses"
    )
    unprocessed = responses.select("response_id", *key_columns)
    if checkpoint.exists():
        unprocessed = materialize(
            anti_join(unprocessed, checkpoint.read(), ["response_id"])
        )
        if unprocessed.isEmpty():
            return
        responses = semi_join(responses, unprocessed, key_columns)
    process_batch(responses)
    checkpoint.write(unprocessed.select("response_id"))
