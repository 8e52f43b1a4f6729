"""Run streaming queries with the ``availableNow`` trigger, checkpointing progress between runs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.sources.storage import Folder

_log = logging.getLogger(__name__)


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's output is inconsistent with its checkpoint."""


def has_committed_batch(checkpoint: Folder) -> bool:
    """Return whether the checkpoint has at least one committed batch."""
    return (checkpoint / "commits").has_data()


def drain_stream(
    writer: DataStreamWriter, checkpoint: Folder, table: str | None = None
) -> None:
    """Process all available input since the last checkpoint, then stop."""
    _log.info("running the stream of %s", checkpoint.path)
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    )
    query = writer.toTable(table) if table else writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def validate_checkpoint(output: Folder, checkpoint: Folder, has_batches: bool) -> None:
    """Reject a new checkpoint with existing output, or vice versa, to avoid loss or duplicates."""
    if (has_batches or output.has_data()) and not (checkpoint / "offsets").has_data():
        raise CheckpointMismatchError(
            f"{output.path} has data, but {checkpoint.path} has no progress"
        )
    if has_committed_batch(checkpoint) and not has_batches:
        raise CheckpointMismatchError(
            f"{checkpoint.path} has progress, but {output.path} has no data"
        )


def drain_to_files(
    writer: DataStreamWriter,
    output: Folder,
    checkpoint: Folder,
    table: str | None = None,
) -> None:
    """Append a stream's backlog to a file sink with exactly-once semantics.

    A file sink skips batch IDs it has already committed and hides files it did not write, so the
    output folder must match the checkpoint.
    """
    validate_checkpoint(output, checkpoint, (output / "_spark_metadata").has_data())
    drain_stream(
        writer.outputMode("append").option("path", output.path), checkpoint, table
    )


def drain_in_batches(
    stream: DataFrame,
    checkpoint: Folder,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of a stream's backlog. It must be idempotent."""
    writer = stream.writeStream.outputMode(output_mode)
    drain_stream(writer.foreachBatch(lambda batch, _: process_batch(batch)), checkpoint)
