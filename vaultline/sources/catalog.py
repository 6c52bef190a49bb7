"""Named tables in the session catalog.

``create_table`` makes a namespace and a typed Parquet table at a given
location if they do not exist yet; ``append_rows`` adds rows to it without
de-duplication, so running it twice adds the rows twice. ``register_views``
exposes the finished warehouse tables to SQL under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, namespace: str, name: str, schema: StructType,
                 location: str) -> str:
    """Create ``namespace.name`` as a Parquet table stored at ``location``."""
    parent = location.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{parent}/{namespace}.db'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({columns}) USING parquet "
        f"LOCATION '{location}'"
    )
    return f"{namespace}.{name}"


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table by column name."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
