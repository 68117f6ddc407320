"""The star-schema warehouse: six tables, a quarantine and saved reports under one location.

Two kinds of auxiliary table are committed with the six. The *journal* holds the sale lines loaded since a *baseline*
of the tables, so that batches can be reordered or rolled back later. ``stray_sales`` indexes the few sales
whose id does not match their row's hash. Every other id determines its month, so a load reads only the months
in its input. If the 64-bit ids of two sales in different months collide, both are kept for the sale id audit to report.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import sale_id
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import update, upsert
from tillhouse.operators.sieve import BloomFilter
from tillhouse.runtime import cached, run_concurrently, scratch_folder
from tillhouse.schemas import DIMENSIONS, SALE_KEY, SALES, STAR_TABLES, Table
from tillhouse.sources.dataset import read_table, table_path
from tillhouse.sources.editions import MONTHS, Snapshot
from tillhouse.sources.files import REPLACED_DIR, SharedPath

JOURNAL = "journal"

_STRAYS = "stray_sales"
_STRAYS_SCHEMA = "sale_id string, sale_date date"


class MergeStats(NamedTuple):
    """Merge metrics: counts of matched keys, inserted keys and updated rows, and the net change in revenue."""

    matched: int
    inserted: int
    corrected: int
    revenue_change: Decimal = Decimal(0)


class Warehouse(Snapshot):
    """The warehouse at one location. Merges are staged, and readers see them after ``publish``."""

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the latest published snapshot of the warehouse."""
        warehouse = cls(spark, location)
        if not warehouse.number:
            raise FileNotFoundError(f"No warehouse has been published at {location}")
        return warehouse

    @classmethod
    def empty(cls, spark: SparkSession, location: str) -> Warehouse:
        """Stage six empty tables that replace any existing tables at ``location`` once published."""
        warehouse = cls(spark, location)
        for table in STAR_TABLES:
            warehouse.link(table.name, None)
        warehouse.link(_STRAYS, None)
        warehouse.notes = {_STRAYS: "listed"}
        warehouse.settle()
        return warehouse

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, location: str | None = None
    ) -> Warehouse:
        """Publish a shallow clone of a dataset's six tables at ``location``, by default in scratch space.

        The clone is copy-on-write: the dataset's files are never modified, and rows are copied when a load changes them.
        """
        warehouse = cls.empty(spark, location or scratch_folder(spark, "warehouse"))
        for table in STAR_TABLES:
            warehouse.link(table.name, table_path(data_dir, table.name))
        del warehouse.notes[_STRAYS]
        warehouse.settle()
        warehouse.publish()
        return warehouse

    @classmethod
    def imported(cls, spark: SparkSession, data_dir: str, location: str) -> Warehouse:
        """Publish a deep copy of a dataset's six tables, independent of the dataset's files."""
        warehouse = cls.empty(spark, location)
        for table in DIMENSIONS:
            warehouse.write(table.name, read_table(spark, data_dir, table.name))
        warehouse.write_parts(SALES.name, read_table(spark, data_dir, SALES.name))
        warehouse._list_strays()
        warehouse.settle()
        warehouse.publish()
        return warehouse

    @property
    def quarantine_folder(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def reports_folder(self) -> str:
        return f"{self.root}/reports"

    def table(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Scan a table. The sales table can be pruned to ``months``, given as ``yyyymm``."""
        return self.scan(table.name, table.schema, months)

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables, keyed by name."""
        return {table.name: self.table(table) for table in STAR_TABLES}

    def create_views(self) -> None:
        """Register the six tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def obsolete_folders(self) -> list[str]:
        """List the obsolete table directories and the archives of replaced reports and rejected records."""
        archive_dirs = (
            f"{folder}/{REPLACED_DIR}"
            for folder in (self.root, self.reports_folder, self.quarantine_folder)
        )
        return super().obsolete_folders() + [
            path for path in archive_dirs if SharedPath(self.spark, path).exists()
        ]

    def baseline(
        self, table: Table, months: Collection[int] | None = None
    ) -> DataFrame:
        """Scan a table as it was before the first journal entry."""
        return self.scan(f"baseline_{table.name}", table.schema, months)

    def settle(self) -> None:
        """Stage the current tables as the baseline and clear the journal. Their rows can no longer be rolled back."""
        for table in STAR_TABLES:
            self.keep_as(table.name, f"baseline_{table.name}")
        self.link(JOURNAL, None)

    def months_holding(self, sales: DataFrame) -> set[int]:
        """Return the month partitions that may contain these sales' ids, which must be derived from their rows."""
        months, _ = run_concurrently(
            self.spark, [lambda: MONTHS.parts_in(sales), self._require_strays]
        )
        if self.is_blank(_STRAYS):
            return months
        return months | MONTHS.parts_in(
            self.scan(_STRAYS, _STRAYS_SCHEMA).join(sales.select(SALES.key), SALES.key)
        )

    def merge(
        self, table: Table, source_df: DataFrame, external_ids: bool = False
    ) -> MergeStats:
        """Stage an upsert of rows with unique keys. Matched rows are updated only in the ``overwritten`` columns.

        A table is rewritten only if it changes. Set ``external_ids`` for sales whose ids are accepted as supplied.
        Source sales are scanned several times, a few columns at a time, so they should be cheap to read.
        """
        if self.is_blank(table.name) and not external_ids:
            return self._fill(table, source_df)
        if table is SALES and not external_ids:
            return self._merge_sales(source_df, external_ids)
        with cached(source_df):
            return (
                self._merge_sales(source_df, external_ids)
                if table is SALES
                else self._merge_dimension(table, source_df)
            )

    def _fill(self, table: Table, source_df: DataFrame) -> MergeStats:
        metrics = Observation()
        amount_expr = "total_sale_amount" if table is SALES else "0.00"
        observed_df = source_df.select(table.columns).observe(
            metrics, F.expr("count(*) AS n"), F.expr(f"sum({amount_expr}) AS amount")
        )
        (self.write_parts if table is SALES else self.write)(table.name, observed_df)
        if self.is_blank(table.name):
            return MergeStats(0, 0, 0)
        return MergeStats(0, metrics.get["n"], 0, metrics.get["amount"] or Decimal(0))

    def _merge_dimension(self, table: Table, source_df: DataFrame) -> MergeStats:
        target_df = self.table(table)
        stats = MergeStats(
            *_compare_with_stored(table, source_df, target_df)
            .selectExpr(*_MERGE_COUNT_EXPRS)
            .first()
        )
        if stats.inserted or stats.corrected:
            self.write(
                table.name, upsert(target_df, source_df, table.key, table.overwritten)
            )
        return stats

    def _merge_sales(self, source_df: DataFrame, external_ids: bool) -> MergeStats:
        """Append new sales to their month partitions, and rewrite only the partitions with changed sales.

        A Bloom filter limits the join to sales that may be in both source and target. All others are written directly.
        """
        has_mismatched_ids = (
            external_ids and not _find_mismatched_sale_ids(source_df).isEmpty()
        )
        target_df = self.table(
            SALES, None if has_mismatched_ids else self.months_holding(source_df)
        )
        bloom_filter = BloomFilter.of_repeated(SALES.key, source_df, target_df)
        candidates_df, unmatched_df = bloom_filter.split(
            source_df.select(SALES.columns)
        )
        compare_cols = [SALES.key, *SALES.overwritten]
        with cached(
            _compare_with_stored(
                SALES,
                candidates_df.select(compare_cols),
                bloom_filter.caught(target_df),
                "sale_date",
            )
        ) as compared_df:
            stats_input_df = union_all([compared_df, unmatched_df.select(compare_cols)])
            *metrics, changed_months = (
                stats_input_df.withColumn("sale_date", F.col("stored.sale_date"))
                .selectExpr(
                    *_MERGE_COUNT_EXPRS,
                    "ifnull(sum(total_sale_amount - ifnull(stored.total_sale_amount, 0)), 0)",
                    f"collect_set({MONTHS.number}) FILTER (WHERE differs)",
                )
                .first()
            )
            stats = MergeStats(*metrics)
            if stats.inserted or stats.corrected:
                corrections = compared_df.filter("differs").select(
                    SALES.key, "stored.sale_date", *SALES.overwritten
                )
                target_candidates_df, unchanged_df = bloom_filter.split(
                    self.table(SALES, changed_months)
                )
                updated_df = update(
                    target_candidates_df,
                    corrections,
                    [SALES.key, "sale_date"],
                    SALES.overwritten,
                )
                inserts_df = candidates_df.join(
                    compared_df.filter("stored IS NULL").select(SALES.key),
                    SALES.key,
                    "semi",
                )
                self.write_parts(
                    SALES.name,
                    union_all([updated_df, inserts_df, unmatched_df]),
                    changed_months,
                    kept=unchanged_df,
                )
        if has_mismatched_ids:
            self._list_strays()
        return stats

    def _require_strays(self) -> None:
        if _STRAYS not in self.notes:
            self._list_strays()

    def _list_strays(self) -> None:
        self.write(_STRAYS, _find_mismatched_sale_ids(self.table(SALES)))
        if self.scan(_STRAYS, _STRAYS_SCHEMA).isEmpty():
            self.link(_STRAYS, None)
        self.notes[_STRAYS] = "listed"


_MERGE_COUNT_EXPRS = ("count(stored)", "count(*) - count(stored)", "count_if(differs)")


def _compare_with_stored(
    table: Table, source_df: DataFrame, target_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left-join source to target on the key, adding the target values as ``stored`` and a ``differs`` change flag."""
    lookup_df = target_df.select(
        table.key,
        F.struct(F.lit(True), *table.overwritten, *extra_cols).alias("stored"),
    )
    changed_expr = " OR ".join(
        [
            "false",
            *(f"stored.{name} IS DISTINCT FROM {name}" for name in table.overwritten),
        ]
    )
    return source_df.join(lookup_df, table.key, "left").withColumn(
        "differs", F.expr(f"stored IS NOT NULL AND ({changed_expr})")
    )


def _find_mismatched_sale_ids(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col(SALES.key) != sale_id(*map(F.col, SALE_KEY))).select(
        SALES.key, "sale_date"
    )
