"""Versioned table storage built on immutable write directories.

Parquet files cannot be updated, and overwriting them in place loses the table if a job fails mid-write.
Each write therefore goes to a new directory and is committed once Spark adds the ``_SUCCESS`` marker::

    stocks.parquet                          user-supplied base data
    stocks/write=000001.replace/            full table snapshot
    observations/write=000001.append/       appended rows
    observations/write=000002.upsert/       rows upserted by key
    observations/write=000003.months/       snapshot of only the month partitions it contains

Nothing is ever deleted, so a DataFrame remains a consistent snapshot of the table at read time.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.runtime import (
    limit_scan_partition_size,
    new_scratch_dir,
    is_broadcastable,
)
from bellwether.sources.months import (
    DateRange,
    rebalance_by_month,
    in_month_partitions,
    in_months,
    in_date_range,
    get_overlapping_months,
    with_month,
)
from bellwether.sources.tables import Table

MAX_PENDING_WRITES = 16


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    table_dir: str

    @property
    def path(self) -> str:
        return f"{self.table_dir}/write={self.number:06d}.{self.kind}.{self.label}".removesuffix(
            "."
        )

    @classmethod
    def at(cls, path: str) -> _Write:
        table_dir, name = path.rsplit("/write=", 1)
        number, kind, *label = name.split(".", 2)
        return cls(int(number), kind, "".join(label), table_dir)


@dataclass(frozen=True)
class Warehouse:
    """The tables in ``input_dir`` combined with the writes in ``output_dir``, which may be the same directory."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    label: str = ""
    stand_ins: Mapping[str, DataFrame] = dataclasses.field(default_factory=dict)
    """DataFrames that override the user-supplied base files, keyed by table name."""

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ) -> Warehouse:
        """Open a warehouse. Without ``output_dir`` this is a dry run: writes go to a new scratch directory."""
        return cls(
            spark,
            input_dir.rstrip("/"),
            (output_dir or new_scratch_dir(spark)).rstrip("/"),
        )

    @classmethod
    def create(cls, spark: SparkSession, output_dir: str | None = None) -> Warehouse:
        """Open a warehouse for jobs that write tables but read no user-supplied ones."""
        data_dir = output_dir or new_scratch_dir(spark)
        return cls.open(spark, data_dir, data_dir)

    def labelled(self, label: str) -> Warehouse:
        """Return a warehouse scoped to a retryable unit of work, such as a date or a micro-batch.

        A write supersedes earlier writes of the same kind and label, which makes retries idempotent.
        """
        return dataclasses.replace(self, label=label)

    def read(self, table: Table, dated: DateRange | None = None) -> DataFrame:
        """Read the current snapshot. For month-partitioned tables, ``dated`` filters to an inclusive date range."""
        return self._assemble(table, self._current_writes(table), dated).drop("month")

    def read_before(self, table: Table, dated: DateRange | None = None) -> DataFrame:
        """Like :meth:`read`, but exclude writes made by earlier attempts under this label."""
        return self._assemble(
            table, self._current_writes(table, self.label), dated
        ).drop("month")

    def read_written(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but exclude the user-supplied base data."""
        return self.read(dataclasses.replace(table, supplied=False))

    def read_all_versions(self, table: Table, after: int | None = None) -> DataFrame:
        """Read all base and committed rows, including superseded ones, or only those written ``after`` a version."""
        writes = [
            write
            for write in self._started_writes(table)
            if write.number > (after or 0)
        ]
        written_df = self._scan(
            table, [write.path for write in writes if self._is_finished(write)]
        ).drop("write")
        if after is None and (
            table.name in self.stand_ins or glob(self.spark, self._supplied_path(table))
        ):
            return written_df.unionByName(self._supplied(table))
        return written_df

    def version(self, table: Table) -> int:
        """Return the table's latest committed version, or 0 if it has none."""
        return next(
            (
                write.number
                for write in reversed(self._started_writes(table))
                if self._is_finished(write)
            ),
            0,
        )

    def version_before(self, table: Table) -> int:
        """Return the latest version visible to :meth:`read_before`."""
        return max(
            (write.number for write in self._current_writes(table, self.label)),
            default=0,
        )

    def has_written(self, table: Table) -> bool:
        """Return whether a write to the table has been committed under this label."""
        matching_writes = (
            write
            for write in self._started_writes(table)
            if write.label and write.label == self.label
        )
        return any(map(self._is_finished, matching_writes))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows. Like the other write methods, this returns the rows read back from the written files."""
        return self._write(table, df, "append")

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows by key. Keys must be unique in ``df`` and must not move between month partitions.

        Upserts are merged on read, so they are compacted once ``MAX_PENDING_WRITES`` have accumulated.
        """
        return self._write(table, df, "upsert")

    def consolidate(self, table: Table) -> None:
        """Compact pending writes by rewriting the affected month partitions, or the whole table if unpartitioned."""
        writes = self._current_writes(table)
        pending_writes = [
            write for write in writes if write.kind in table.folded_writes
        ]
        if pending_writes and table.monthly_by:
            affected_df = self._assemble(table, writes, None).filter(
                in_months(table.monthly_by, self._months(*pending_writes))
            )
            self.labelled("")._write(
                table, rebalance_by_month(affected_df, table.monthly_by), "months"
            )
        elif pending_writes:
            self.labelled("").replace(table, self.read(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(table, df, "replace")

    def draft(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage a :meth:`replace` so that the rows can be validated before :meth:`publish` commits them."""
        return self._save(
            table,
            df,
            "replace",
            {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"},
        )

    def publish(self, table: Table) -> None:
        """Commit the write just staged by :meth:`draft`."""
        touch(self.spark, f"{self._started_writes(table)[-1].path}/_SUCCESS")

    def _write(self, table: Table, df: DataFrame, kind: str) -> DataFrame:
        # Labelled work may still be retried, so skip compaction once it has written to the table.
        if kind in ("append", "upsert") and (table.key or kind in table.folded_writes):
            pending_count = sum(
                write.kind in table.folded_writes
                for write in self._current_writes(table)
            )
            if pending_count >= MAX_PENDING_WRITES and not self.has_written(table):
                self.consolidate(table)
        return self._save(table, df, kind, {})

    def _save(
        self, table: Table, df: DataFrame, kind: str, options: Mapping[str, str]
    ) -> DataFrame:
        next_version = (
            max((write.number for write in self._started_writes(table)), default=0) + 1
        )
        write = _Write(
            next_version, kind, self.label, f"{self.output_dir}/{table.name}"
        )
        writer = _to_storage_schema(table.conform(df), table).write.options(**options)
        writer.save(
            write.path,
            format=table.file_format,
            partitionBy="month" if table.monthly_by else None,
        )
        return self._scan(table, [write.path]).drop("write", "month")

    def _started_writes(self, table: Table) -> list[_Write]:
        data_dirs = {self.input_dir, self.output_dir}
        paths = {
            path
            for data_dir in data_dirs
            for path in glob(self.spark, f"{data_dir}/{table.name}/write=*")
        }
        return sorted(map(_Write.at, paths))

    def _is_finished(self, write: _Write) -> bool:
        return bool(glob(self.spark, f"{write.path}/_SUCCESS"))

    def _months(self, *writes: _Write) -> set[str]:
        return {
            path.rsplit("=", 1)[1]
            for write in writes
            for path in glob(self.spark, f"{write.path}/month=*")
        }

    def _current_writes(self, table: Table, ignored_label: str = "") -> list[_Write]:
        """Return the active committed writes, newest first. Superseded directories are never accessed."""
        active_writes, seen_compaction = {}, False
        for write in reversed(self._started_writes(table)):
            idempotency_key = write.kind, write.label or write.path
            is_superseded = idempotency_key in active_writes or (
                seen_compaction and write.kind in table.folded_writes
            )
            if (
                is_superseded
                or (ignored_label and write.label == ignored_label)
                or not self._is_finished(write)
            ):
                continue
            active_writes[idempotency_key], seen_compaction = (
                write,
                seen_compaction or write.kind == "months",
            )
            if write.kind == "replace":
                break
        return list(active_writes.values())

    def _assemble(
        self, table: Table, writes: list[_Write], dated: DateRange | None
    ) -> DataFrame:
        """Merge writes into a snapshot. Small upserts need a single scan; large ones shuffle only affected months."""
        df = self._without_upserts(
            table, [write for write in writes if write.kind != "upsert"]
        )
        if upserts := [write for write in writes if write.kind == "upsert"]:
            changes_df = self._scan(table, [write.path for write in upserts])
            if not table.monthly_by:
                return _merge_changes(df, changes_df, table)
            if months := (
                get_overlapping_months(self._months(*upserts), dated)
                if dated
                else self._months(*upserts)
            ):
                month_filter = in_months(table.monthly_by, months)
                changes_df = changes_df.filter(month_filter)
                if is_broadcastable(changes_df.select(*table.key)):
                    df = _merge_changes(df, changes_df, table, month_filter)
                else:
                    df = df.filter(~in_month_partitions(months)).unionByName(
                        _merge_changes(df.filter(month_filter), changes_df, table)
                    )
        return df.filter(in_date_range(table.monthly_by, dated)) if dated else df

    def _without_upserts(self, table: Table, writes: list[_Write]) -> DataFrame:
        """Read the latest snapshot of each month partition, or of the whole table, plus subsequent appends."""
        paths, rewritten_months = [], set()
        for write in writes:
            if rewritten_months or write.kind == "months":
                months = self._months(write) - rewritten_months
                paths += [f"{write.path}/month={month}" for month in months]
                rewritten_months |= months if write.kind == "months" else set()
            else:
                paths.append(write.path)
        if not table.supplied or any(write.kind == "replace" for write in writes):
            return self._scan(table, paths).drop("write")
        base_df = self._supplied(table)
        if rewritten_months:
            base_df = base_df.filter(~in_months(table.monthly_by, rewritten_months))
        return (
            base_df.unionByName(self._scan(table, paths).drop("write"))
            if paths
            else base_df
        )

    def _supplied(self, table: Table) -> DataFrame:
        if table.name in self.stand_ins:
            return _to_storage_schema(table.conform(self.stand_ins[table.name]), table)
        base_df = self.spark.read.schema(table.schema).parquet(
            self._supplied_path(table)
        )
        return _to_storage_schema(
            _limit_monthly_scan_partition_size(base_df, table), table
        )

    def _supplied_path(self, table: Table) -> str:
        return f"{self.input_dir}/{table.name}.parquet"

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        """Read the given write directories, including the ``write`` partition column."""
        if not paths:
            return _to_storage_schema(table.empty(self.spark), table)
        schema = f"{table.schema}, write string" + (
            ", month date" if table.monthly_by else ""
        )
        dfs = (
            self.spark.read.load(
                list(group), table.file_format, schema, basePath=table_dir
            )
            for table_dir, group in itertools.groupby(
                sorted(paths), lambda path: path.rsplit("/write=", 1)[0]
            )
        )
        return _limit_monthly_scan_partition_size(
            reduce(DataFrame.unionByName, dfs), table
        )


def read_table(
    spark: SparkSession, data_dir: str, table: Table, dated: DateRange | None = None
) -> DataFrame:
    """Read the current snapshot of a table in ``data_dir``."""
    return Warehouse.open(spark, data_dir, data_dir).read(table, dated)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the current snapshots of several tables in ``data_dir``."""
    return [read_table(spark, data_dir, table) for table in tables]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]


def touch(spark: SparkSession, name: str) -> None:
    """Create an empty file."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path).close()


def _to_storage_schema(df: DataFrame, table: Table) -> DataFrame:
    return with_month(df, table.monthly_by) if table.monthly_by else df


def _limit_monthly_scan_partition_size(df: DataFrame, table: Table) -> DataFrame:
    return limit_scan_partition_size(df) if table.monthly_by else df


def _merge_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    table: Table,
    target_filter: Column | bool = True,
) -> DataFrame:
    """Upsert the latest change per key into ``target_df``, replacing only rows that match ``target_filter``."""
    versioned_df = changes_df.withColumn(
        "write", F.expr("CAST(substring_index(write, '.', 1) AS INT)")
    )
    latest_exprs = (
        F.expr(f"max_by({column}, write) AS {column}")
        for column in table.fields
        if column not in table.key
    )
    changed_keys_df = changes_df.selectExpr(
        *(f"{column} AS _{column}" for column in table.key)
    )
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _{column}" for column in table.key)
    )
    unchanged_df = target_df.join(
        changed_keys_df, join_condition & target_filter, "left_anti"
    )
    return unchanged_df.unionByName(
        _to_storage_schema(versioned_df.groupBy(*table.key).agg(*latest_exprs), table)
    )
