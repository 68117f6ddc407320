"""Plain Parquet tables with atomic multi-table commits.

Jobs only ever write new directories. A small JSON manifest in ``editions/`` lists the directories that
make up each table, and a commit creates the next manifest version. Readers open the latest version, so
they never see a partial load, and a failed job needs no cleanup before it is retried.

Large tables use integer partitions, by default the month of ``sale_date``: a job writes the partitions
it changes, and the next manifest references the existing directories for all others.
"""

from __future__ import annotations

import calendar
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.runtime import PARQUET_COMPRESSION, run_concurrently, size_in_bytes
from tillhouse.sources.files import SharedPath

# A partition with this many directories is compacted into one, which keeps file listings short.
MAX_FOLDERS_PER_PART = 16
# Files whose average size is below this threshold are compacted when their partitions are rewritten.
SMALL_FILE_BYTES = 512 << 10


class PartitionSpec(NamedTuple):
    """A table's partition column name, the SQL expression for its value, and the sort column within partitions."""

    name: str
    number: str
    order: str

    def parts_in(self, df: DataFrame) -> set[int]:
        return {row[0] for row in df.selectExpr(self.number).distinct().collect()}


# Months are encoded as ``yyyymm``. The calendar bounds the partition count.
MONTHS = PartitionSpec("month", "year(sale_date) * 100 + month(sale_date)", "sale_date")


def filter_by_months(df: DataFrame, months: Collection[int]) -> DataFrame:
    """Filter rows to the given months. The date range predicate lets Parquet skip row groups."""
    if not months:
        return df.limit(0)
    first = divmod(min(months), 100)
    last = divmod(max(months), 100)
    in_range = F.col("sale_date").between(
        date(*first, 1), date(*last, calendar.monthrange(*last)[1])
    )
    return df.filter(in_range & F.expr(MONTHS.number).isin(sorted(months)))


@dataclass(frozen=True)
class _TableLayout:
    """A table's unpartitioned base directory (``whole``) and partition directories (``parts``).

    If ``remaining`` is set, only those months are read from the base directory.
    """

    whole: str | None = None
    remaining: list[int] | None = None
    parts: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """The latest committed tables under ``root``, plus the changes staged for the next commit.

    ``notes`` holds small metadata values that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        manifest_name = SharedPath(spark, f"{root}/editions").last_name("*.json")
        self.number = int(manifest_name.removesuffix(".json")) if manifest_name else 0
        manifest = (
            json.loads(self._listing(self.number).read_text()) if manifest_name else {}
        )
        self._tables = {
            name: _TableLayout(**layout)
            for name, layout in manifest.get("tables", {}).items()
        }
        self.notes = manifest.get("notes", {})

    def scan(
        self, name: str, schema: StructType | str, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. A table that was never written is empty."""
        layout = self._tables.get(name, _TableLayout())
        paths = [
            path
            for path, partition in layout.parts.items()
            if parts is None or partition in parts
        ]
        partitioned_df = self._parquet(schema, paths)
        if layout.whole is None:
            return partitioned_df
        base_df = self._parquet(schema, [layout.whole])
        if layout.remaining:
            base_df = filter_by_months(
                base_df,
                [
                    month
                    for month in layout.remaining
                    if parts is None or month in parts
                ],
            )
        elif parts is not None:
            base_df = filter_by_months(base_df, parts)
        return base_df.unionByName(partitioned_df) if paths else base_df

    def is_blank(self, name: str) -> bool:
        """Return whether a table has no data directories."""
        return self._tables.get(name, _TableLayout()) == _TableLayout()

    def link(self, name: str, path: str | None) -> None:
        """Stage existing Parquet data as a table without copying or modifying it; ``None`` stages an empty table."""
        self._tables[name] = _TableLayout(
            whole=path and SharedPath(self.spark, path).qualified()
        )

    def keep_as(self, name: str, target_name: str) -> None:
        """Stage a zero-copy clone of a table's current rows as ``target_name``."""
        self._tables[target_name] = self._tables.get(name, _TableLayout())

    def write(self, name: str, df: DataFrame) -> None:
        """Stage a full overwrite of the table with ``df``."""
        folder = self._new_folder(name)
        df.write.parquet(self._located(folder), compression=PARQUET_COMPRESSION)
        self._tables[name] = _TableLayout(whole=folder)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df``, without a shuffle, as a partition keyed by the next snapshot version, and read it back."""
        layout = self._tables.get(name, _TableLayout())
        folder = self._new_folder(name)
        df.write.parquet(self._located(folder), compression=PARQUET_COMPRESSION)
        self._tables[name] = replace(
            layout, parts=layout.parts | {folder: self.number + 1}
        )
        return self._parquet(df.schema, [folder])

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        overwrite_parts: Collection[int] = (),
        by: PartitionSpec = MONTHS,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        kept: DataFrame | None = None,
    ) -> None:
        """Stage ``df``, overwriting the partitions in ``overwrite_parts`` and appending to any others.

        When a partition's directories are compacted into one, ``compact`` may drop obsolete rows.
        ``kept`` adds rows scanned directly from the overwritten partitions, which therefore need no shuffle.
        """
        layout = self._tables.get(name, _TableLayout())
        if kept is not None and not self._is_well_filed(
            name, df.schema, overwrite_parts
        ):
            df, kept = df.unionByName(kept), None
        folder_counts = Counter(layout.parts.values())
        fragmented_parts = {
            part
            for part, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PART
        } - set(overwrite_parts)
        if fragmented_parts:
            df = df.unionByName(compact(self.scan(name, df.schema, fragmented_parts)))
        overwrite_parts = fragmented_parts | set(overwrite_parts)

        folder = self._new_folder(name)
        # Rebalancing keeps the file count per partition low while splitting large partitions across tasks.
        output_df = df.withColumn(by.name, F.expr(by.number)).hint("rebalance", by.name)
        if kept is not None:
            output_df = output_df.unionByName(
                kept.withColumn(by.name, F.expr(by.number))
            )
        sorted_df = output_df.sortWithinPartitions(by.name, by.order)
        writer = sorted_df.write.option("compression", PARQUET_COMPRESSION).partitionBy(
            by.name
        )
        steps = [
            lambda: writer.parquet(self._located(folder)),
            lambda: self._superseding(layout, overwrite_parts),
        ]
        _, base_layout = run_concurrently(self.spark, steps)

        partition_dirs = (
            entry
            for entry in SharedPath(self.spark, self._located(folder)).names()
            if "=" in entry
        )
        parts = {
            path: part
            for path, part in layout.parts.items()
            if part not in overwrite_parts
        }
        parts |= {
            f"{folder}/{entry}": int(entry.partition("=")[2])
            for entry in partition_dirs
        }
        self._tables[name] = replace(base_layout, parts=parts)

    def publish(self) -> None:
        """Commit all staged changes atomically. Raises ``FileExistsError`` if another job committed first."""
        tables = {name: asdict(layout) for name, layout in sorted(self._tables.items())}
        self._listing(self.number + 1).create_text(
            json.dumps({"tables": tables, "notes": self.notes}, indent=2)
        )
        self.number += 1

    def obsolete_folders(self) -> list[str]:
        """List the directories orphaned by superseded snapshots and failed jobs, for a retention job to expire.

        Excludes those of jobs that may still be running. Readers of older snapshots may still need the listed ones.
        """
        in_use = {
            "/".join(path.split("/")[:3])
            for layout in self._tables.values()
            for path in (layout.whole or "", *layout.parts)
        }
        candidates = (
            f"tables/{table}/{name}"
            for table in SharedPath(self.spark, f"{self.root}/tables").names()
            for name in SharedPath(self.spark, f"{self.root}/tables/{table}").names()
            if int(name.partition("-")[0]) <= self.number
        )
        return [self._located(folder) for folder in candidates if folder not in in_use]

    def _is_well_filed(
        self, name: str, schema: StructType, parts: Collection[int]
    ) -> bool:
        """Return whether the partitions have their own files, averaging at least ``SMALL_FILE_BYTES``."""
        layout = self._tables.get(name, _TableLayout())
        if not parts or (layout.whole and set(parts) & set(layout.remaining or parts)):
            return False
        stored_df = self._parquet(
            schema,
            [path for path, partition in layout.parts.items() if partition in parts],
        )
        return size_in_bytes(stored_df) >= SMALL_FILE_BYTES * len(
            stored_df.inputFiles()
        )

    def _superseding(self, layout: _TableLayout, months: set[int]) -> _TableLayout:
        """Exclude the given months from the base directory. Its dates are scanned only the first time."""
        if not layout.whole or not months:
            return layout
        base_months = layout.remaining or MONTHS.parts_in(
            self._parquet("sale_date date", [layout.whole])
        )
        remaining = sorted(set(base_months) - months)
        return _TableLayout(layout.whole, remaining) if remaining else _TableLayout()

    def _listing(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/editions/{version:010d}.json")

    def _new_folder(self, name: str) -> str:
        return f"tables/{name}/{self.number + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _located(self, folder: str) -> str:
        """Resolve a manifest path. Managed paths are relative so the root can be moved; linked paths are absolute."""
        return f"{self.root}/{folder}" if folder.startswith("tables/") else folder

    def _parquet(self, schema: StructType | str, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*map(self._located, folders))
        # An explicit limit(0) marks the relation as empty, so Catalyst can eliminate joins with it.
        return df if folders else df.limit(0)
