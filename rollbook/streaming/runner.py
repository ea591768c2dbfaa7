"""Upsert streaming micro-batches into keyed tables.

Every table's merge is order-independent, so late data is always included and no watermark is needed. Each
micro-batch is upserted with its batch ID as the version, which makes writes idempotent: if Spark replays a
batch after a restart, tables that already committed it skip it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.storage.filesystem import join
from rollbook.storage.keyed_table import KeyedTable


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    Without an ``interval`` such as ``1 minute``, the stream processes all available data and then stops.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader_options(self) -> dict[str, int]:
        return (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )


CATCH_UP = Pace()


@dataclass(frozen=True)
class StreamTarget:
    """A target table and the transformation that derives its rows from a micro-batch."""

    table: KeyedTable
    rows_of: Callable[[DataFrame], DataFrame]


def run_stream(
    stream_df: DataFrame,
    targets: Sequence[StreamTarget],
    state_dir: str,
    config: Pace = CATCH_UP,
) -> None:
    """Upsert a stream into its target tables, resuming from the checkpoint in ``state_dir``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(targets) > 1:
            batch_df.persist()
        try:
            applied = [
                target.table.upsert(target.rows_of(batch_df), batch_id)
                for target in targets
            ]
            if not any(applied):
                # A replayed batch must still be consumed for Spark's state store to advance.
                batch_df.write.format("noop").mode("append").save()
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", join(state_dir, "checkpoint")
    )
    writer.trigger(**trigger).start().awaitTermination()
