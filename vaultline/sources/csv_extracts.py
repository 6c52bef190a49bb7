"""Headed CSV extracts, written and read back without loss.

Options are chosen for an exact round trip: UTF-8, a header line, fields
quoted where needed with ``"`` doubled inside quotes, NULL written as ``\\N``
while an empty string is written as ``""`` (so the two stay distinct), no
trimming of leading or trailing blanks, and records that may span lines.
A file with such records is read by one task; all others are split. Reading always takes a declared schema, never an inferred one, so leading
zeros and long digit strings stay text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_MARK = "\\N"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, which must not exist yet."""
    df.write.options(**_COMMON, quoteAll="false", escapeQuotes="true").csv(path)


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field anywhere in the extract holds a line break: then a line has an
    odd number of quotes, or a carriage return stands in it."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where((quotes % 2 == 1) | F.contains("value", F.lit("\r"))).isEmpty()


def read_csv_extract(spark: SparkSession, path: str, schema: StructType,
                     date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read a headed CSV extract with a declared schema."""
    opts = dict(_COMMON, dateFormat=date_format, multiLine=str(spans_lines(spark, path)).lower(), mode="FAILFAST")
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).csv(path)


def land_csv_extracts(spark: SparkSession, csv_dir: str, typed_dir: str, schemas: dict[str, StructType]) -> None:
    """Store the CSV extracts ``<table>.csv`` of ``csv_dir`` as the typed tables that the
    daily load reads, ``<table>.parquet`` in ``typed_dir``. Each is parsed once."""
    def land(table: str) -> None:
        read_csv_extract(spark, f"{csv_dir}/{table}.csv", schemas[table]).write.parquet(f"{typed_dir}/{table}.parquet")

    with ThreadPoolExecutor(len(schemas)) as pool:
        list(pool.map(land, schemas))
