"""Data-quality checks and extract quarantine.

Checks follow the usual column assertions:

* ``unique``          -- rows whose non-NULL value occurs more than once;
* ``not_null``        -- rows where the column is NULL;
* ``accepted_values`` -- rows with a non-NULL value outside the list.

A suite counts the last two kinds in one aggregation per table, and every table is
scanned only for the columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their count."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str, group_by: list[str] | None = None) -> DataFrame:
    """Rows with ``col`` NULL, counted per ``group_by`` (groups with none are omitted)."""
    nulls = df.where(F.col(col).isNull())
    if group_by:
        return nulls.groupBy(*group_by).agg(F.count(F.lit(1)).alias("failures"))
    return nulls.agg(F.count(F.lit(1)).alias("failures"))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values``, with their number of rows."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    values: tuple = ()


def _count_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """The not-null and accepted-values checks of one table, in one aggregation."""
    def failed(check: Check) -> Column:
        c = F.col(check.column)
        return c.isNull() if check.kind == "not_null" else c.isNotNull() & ~c.isin(*check.values)

    counted = df.agg(*(F.count(F.when(failed(check), 1)).alias(f"_{i}") for i, check in enumerate(checks)))
    return counted.select(F.inline(F.array(*(
        F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
                 F.col(f"_{i}").alias("failures")) for i, c in enumerate(checks)))))


def _count_repeats(df: DataFrame, check: Check) -> DataFrame:
    return check_unique(df, check.column).agg(F.sum("occurrences").alias("failures")).select(
        F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"), F.lit(check.kind).alias("check_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: table_name, column_name, check_name, failures (zeros included).

    Each table is read once for all its not-null and accepted-values checks, and
    once for each column that must be unique.
    """
    unknown = {c.kind for c in checks} - {"unique", "not_null", "accepted_values"}
    if unknown:
        raise ValueError(f"unknown checks {sorted(unknown)}")
    parts = [_count_repeats(tables[c.table], c) for c in checks if c.kind == "unique"]
    for name, df in tables.items():
        counted = [c for c in checks if c.table == name and c.kind != "unique"]
        if counted:
            parts.append(_count_failures(df, counted))
    return reduce(DataFrame.unionByName, parts)


# -- quarantine of raw extracts --------------------------------------------
QUARANTINE_REASONS = ("repeated_row", "null_key", "bad_date", "conflicting_key")


def quarantine(df: DataFrame, key: str, day_col: str = "extract_date",
               date_columns: tuple[str, ...] = (), date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Tag every row of an extract with the first reason it is set aside, or
    NULL when it passes. Reasons, in order:

    ``repeated_row``    an exact copy of another row of the same day (one copy passes);
    ``null_key``        the key is NULL;
    ``bad_date``        a text date column holds text that is not a valid date;
    ``conflicting_key`` another row of the day has the same key but differs in some
                        column, whatever else is wrong with it (all such rows).

    Copies are collapsed with a grouped count (partial aggregation, so a key or
    row holding a large share of the data is no hot spot); conflicting keys are
    found with a per-(day, key) count joined back on the key. Rows come back
    with a ``copies`` column: how many identical rows each output row stands for.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    bad = F.lit(False)
    for c in date_columns:
        bad = bad | (F.col(c).isNotNull() & F.try_to_date(F.col(c), date_format).isNull())
    early = F.when(k.isNull(), "null_key").when(bad, "bad_date")
    tagged = grouped.withColumn("_early", early)
    keys = (
        tagged.where(k.isNotNull())
        .groupBy(day_col, key).agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select(F.col(day_col).alias("_q_day"), F.col(key).alias("_q_key"), F.lit(True).alias("_conflict"))
    )
    tagged = tagged.join(
        keys, (tagged[day_col] == keys["_q_day"]) & (tagged[key] == keys["_q_key"]), "left"
    )
    reason = F.coalesce(
        F.col("_early"), F.when(F.col("_conflict"), F.lit("conflicting_key"))
    )
    first = tagged.select(*cols, reason.alias("reason"), F.lit(1).cast("long").alias("copies"))
    repeats = tagged.where(F.col("_n") > 1).select(
        *cols, F.lit("repeated_row").alias("reason"), (F.col("_n") - 1).cast("long").alias("copies"))
    return first.unionByName(repeats)
