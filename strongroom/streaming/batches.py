"""Apply each micro-batch to its target tables exactly once.

An archive must accept arbitrarily late data, so Spark could never evict state with a watermark. The
target table serves as the state instead: each batch is aggregated and merged with the existing rows
by key. Every write records the batch ID, so a batch replayed after a restart skips the tables it has
already committed to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.schema import TableSpec
from strongroom.sources.archive import Archive
from strongroom.sources.table import Table, Transform

STREAMS_DIR = "streams"


@dataclass(frozen=True)
class MicroBatch:
    """Idempotent writer for one micro-batch of the stream ``name``. Writes to each table at most once."""

    archive: Archive
    name: str
    number: int

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        table = self.archive.table(spec)
        if not self._has_reached(table):
            table.append(df, {self.name: self.number})

    def fold(self, spec: TableSpec, df: DataFrame, combine: Transform) -> None:
        """Upsert ``df`` into a table. ``combine`` must reduce any rows with the table's schema to one per key."""
        table = self.archive.table(spec)
        if not table.exists():
            self.append(spec, combine(df))
        elif not self._has_reached(table):
            table.upsert(combine(df), combine, {self.name: self.number})

    def _has_reached(self, table: Table) -> bool:
        return table.marks().get(self.name, -1) >= self.number


def start_stream(
    archive: Archive,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed in the archive under ``streams/<name>``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, process the available data and stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, MicroBatch(archive, name, batch_id)
            )
        )
        .option("checkpointLocation", f"{archive.folder.uri}/{STREAMS_DIR}/{name}")
        .trigger(**trigger)
        .start()
    )
