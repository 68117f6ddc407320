"""Helpers for starting streaming queries and maintaining running totals from deltas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import Field, to_ddl
from tillhouse.sources.editions import Snapshot


def start(
    writer: DataStreamWriter, location: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume the stream ``name`` from its checkpoint under ``location``."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{location}/checkpoints/{name}"
    ).start()


@dataclass(frozen=True)
class RunningTotals:
    """A table of sums per key. The first sum is a count, and a key is removed when its count drops to 0."""

    name: str
    keys: tuple[Field, ...]
    sums: tuple[Field, ...]

    def scan(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.scan(self.name, to_ddl([*self.keys, *self.sums]))

    def add(self, snapshot: Snapshot, deltas: DataFrame) -> None:
        """Add ``deltas``, which may be negative, to the totals and stage the result in ``snapshot``."""
        current = self.scan(snapshot)
        combined = current.unionByName(deltas.select(current.columns))
        updated = combined.groupBy(*(key.name for key in self.keys)).agg(
            *(
                F.sum(field.name).cast(field.type).alias(field.name)
                for field in self.sums
            )
        )
        snapshot.write(self.name, updated.filter(F.col(self.sums[0].name) > 0))
