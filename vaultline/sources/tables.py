"""Partitioned Parquet tables and tables with a load history.

``write_partition`` replaces exactly one partition folder of a table, which
is how a daily fact is rerun: other days are never touched, and a rerun that
produces no rows leaves no rows for its day.

``HistoryTable`` keeps every load of a table readable: rows are stored under
``load_id=<n>`` and an audit table records ``(load_id, committed_at,
operation, added_rows)`` only after the data is written. A load that was
written but never audited is invisible. The state at version ``v`` is every
audited load from the last ``replace`` at or before ``v`` (or the first
load) through ``v``; reads prune to those partitions.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.session import path_exists, remove_own_folder


def partition_path(table_root: str, column: str, value) -> str:
    return f"{table_root.rstrip('/')}/{column}={value}"


def write_partition(df: DataFrame, table_root: str, column: str, value) -> int:
    """Replace partition ``column=value`` of the table at ``table_root``.

    ``df`` must not contain ``column``. Returns the number of rows written,
    read from the Parquet footers. A partition that ends up empty and did not
    exist before this call is removed again, so an empty rerun creates no day.
    """
    path = partition_path(table_root, column, value)
    existed = path_exists(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.parquet(path).count()
    if rows == 0 and not existed:
        remove_own_folder(df.sparkSession, path)
    return rows


def read_partitioned(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", table_root).parquet(table_root)


class UnknownVersionError(LookupError):
    """A load id or instant that names no committed load."""


class HistoryTable:
    """A table whose every load stays readable (append or replace)."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.data_root = f"{self.root}/data"
        self.audit_root = f"{self.root}/_loads"

    # -- writing -------------------------------------------------------
    def loads(self) -> DataFrame:
        """The audit table: one row per committed load."""
        schema = "load_id long, committed_at timestamp, operation string, added_rows long"
        if not path_exists(self.spark, self.audit_root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.audit_root)

    def _last(self):
        # Instants leave Spark as microseconds since 1970: a timestamp would
        # take on the time zone of this Python process.
        row = self.loads().agg(F.max("load_id"), F.max(F.unix_micros("committed_at"))).collect()[0]
        return (row[0] or 0), (row[1] or 0)

    def _commit(self, df: DataFrame, operation: str) -> int:
        last_id, last_at = self._last()
        load_id = last_id + 1
        added = write_partition(df.select(*self.schema.fieldNames()), self.data_root, "load_id", load_id)
        now = max(time.time_ns() // 1000, last_at + 1)
        audit = self.spark.createDataFrame(
            [(load_id, now, operation, added)], "load_id long, at long, operation string, added_rows long",
        ).select("load_id", F.timestamp_micros("at").alias("committed_at"), "operation", "added_rows")
        audit.coalesce(1).write.mode("append").parquet(self.audit_root)
        return load_id

    def append(self, df: DataFrame) -> int:
        """Add rows as a new load (no deduplication); returns its load id."""
        return self._commit(df, "append")

    def replace(self, df: DataFrame) -> int:
        """Make ``df`` the whole table as a new load; earlier loads stay readable."""
        return self._commit(df, "replace")

    # -- reading -------------------------------------------------------
    def history_rows(self) -> DataFrame:
        """All stored rows with their ``load_id`` (including unaudited loads)."""
        schema = StructType(list(self.schema.fields)).add("load_id", "long")
        return read_partitioned(self.spark, self.data_root, schema)

    def _base(self, version: int) -> int:
        row = (
            self.loads()
            .agg(
                F.max(F.when(F.col("load_id") == version, F.col("load_id"))).alias("found"),
                F.max(F.when((F.col("operation") == "replace") & (F.col("load_id") <= version),
                             F.col("load_id"))).alias("base"),
            )
            .collect()[0]
        )
        if row["found"] is None:
            raise UnknownVersionError(f"no committed load {version} in {self.root}")
        return row["base"] or 1

    def as_of_version(self, version: int) -> DataFrame:
        """The table exactly as it stood after load ``version``."""
        base = self._base(version)
        return (
            self.history_rows()
            .where(F.col("load_id").between(base, version))
            .select(*self.schema.fieldNames())
        )

    def version_at(self, instant) -> int:
        """The greatest load committed at or before ``instant`` (UTC)."""
        if isinstance(instant, str):
            instant = dt.datetime.fromisoformat(instant)
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        micros = (instant - dt.datetime.fromtimestamp(0, dt.timezone.utc)) // dt.timedelta(microseconds=1)
        row = self.loads().where(F.unix_micros("committed_at") <= micros).agg(F.max("load_id")).collect()[0]
        if row[0] is None:
            raise UnknownVersionError(f"no load of {self.root} committed at or before {instant}")
        return int(row[0])

    def as_of_timestamp(self, instant) -> DataFrame:
        """The table as it stood at ``instant``: the last load committed by then."""
        return self.as_of_version(self.version_at(instant))

    def history(self) -> DataFrame:
        """One row per load, oldest first: load_id, committed_at, operation,
        added_rows and total_rows (rows readable as of that load)."""
        from pyspark.sql import Window

        loads = self.loads()
        # The audit table has one row per load, so ordering it whole is cheap.
        upto = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        base = F.max(F.when(F.col("operation") == "replace", F.col("load_id"))).over(upto)
        with_base = loads.withColumn("_base", F.coalesce(base, F.lit(1)))
        segment = Window.partitionBy("_base").orderBy("load_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        return (
            with_base.withColumn("total_rows", F.sum("added_rows").over(segment).cast("long"))
            .select("load_id", "committed_at", "operation", "added_rows", "total_rows")
            .orderBy("load_id")
        )
