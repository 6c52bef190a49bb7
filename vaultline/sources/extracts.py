"""Reading the raw extracts with their declared schemas.

An extract folder holds one Parquet dataset per table, named ``<table>.parquet``.
Filters on ``extract_date`` or the feed timestamps are pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.sources.schemas import CODE_LIST_SCHEMAS, EXTRACT_SCHEMAS


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-MM-dd`` text or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def extract_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The whole extract of ``table`` with its declared schema."""
    schema = EXTRACT_SCHEMAS[table] if table in EXTRACT_SCHEMAS else CODE_LIST_SCHEMAS[table]
    return spark.read.schema(schema).parquet(extract_path(data_dir, table))


def read_snapshot(spark: SparkSession, data_dir: str, table: str, day) -> DataFrame:
    """One day's full snapshot of an entity table, ``extract_date`` dropped.

    Exact repeats are kept; staging removes them.
    """
    return (
        read_extract(spark, data_dir, table)
        .where(F.col("extract_date") == F.lit(as_date(day)))
        .drop("extract_date")
    )


def on_day(ts: Column, day) -> Column:
    """Rows whose timestamp falls on ``day``, as a range the scan can prune."""
    start = as_date(day)
    end = start + dt.timedelta(days=1)
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def extract_days(spark: SparkSession, data_dir: str, tables=None) -> list[dt.date]:
    """The distinct extract days over the entity tables, ascending.

    Only the days (one value per business day) reach the driver.
    """
    from functools import reduce

    from vaultline.sources.schemas import ENTITY_TABLES

    frames = [
        read_extract(spark, data_dir, t).select("extract_date") for t in (tables or ENTITY_TABLES)
    ]
    rows = (
        reduce(DataFrame.unionByName, frames)
        .where(F.col("extract_date").isNotNull())
        .distinct()
        .orderBy("extract_date")
        .collect()
    )
    return [r[0] for r in rows]
