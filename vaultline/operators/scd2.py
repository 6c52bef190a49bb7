"""Type-2 slowly changing dimensions over successive full snapshots.

A dimension row is one *version* of a business key:

    surrogate key, business key, tracked columns...,
    dtf_start_date, dtf_end_date, dtf_current_flag

The open version of a key has ``dtf_end_date`` NULL and flag ``'Y'``; a
closed version ends on its successor's start date (half-open interval).

Applying day ``d``'s snapshot (a full snapshot: a missing key is deleted):

========================  =====================  =============================
key in snapshot           current version        result
========================  =====================  =============================
yes                       none                   open a version
yes                       values differ          close it on d, open a new one
yes                       values equal           unchanged
no                        yes                    close it on d (no tombstone)
========================  =====================  =============================

New versions are numbered together after the highest surrogate key so far,
in business-key order. Tracked values are compared value by value, NULL
equal only to NULL; ``compare="hash"`` compares the concatenated MD5
fingerprint instead, which cannot tell ``('ab','c')`` from ``('a','bc')``.

The plan is one full outer join of the current versions with the snapshot
on the business key; the snapshot is first reduced to one row per key with a
partial (map-side) aggregation, which also detects keys with two different
rows. Closed history is never touched, so a stored dimension only needs the
day's changed and current rows written (see ``vaultline.sources.warehouse``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from vaultline.functions.columns import fingerprint
from vaultline.operators.keys import number_rows
from vaultline.session import materialize

START, END, FLAG = "dtf_start_date", "dtf_end_date", "dtf_current_flag"
CLASSES = ("new", "changed", "deleted", "unchanged")


class DuplicateKeyError(ValueError):
    """A snapshot holds two different rows for one business key."""


@dataclass(frozen=True)
class Scd2Spec:
    """How one dimension is versioned."""

    surrogate_key: str
    business_key: str
    tracked: tuple[str, ...]
    compare: str = "values"
    null_keys: str = "drop"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.business_key, *self.tracked, START, END, FLAG]


def dimension_schema(spec: Scd2Spec, snapshot_schema: StructType) -> StructType:
    """Schema of the dimension built from a snapshot with ``snapshot_schema``."""
    by_name = {f.name: f.dataType for f in snapshot_schema.fields}
    fields = [StructField(spec.surrogate_key, LongType(), True),
              StructField(spec.business_key, by_name[spec.business_key], True)]
    fields += [StructField(c, by_name[c], True) for c in spec.tracked]
    fields += [StructField(START, DateType(), True), StructField(END, DateType(), True),
               StructField(FLAG, StringType(), True)]
    return StructType(fields)


def keyed_snapshot(snapshot: DataFrame, spec: Scd2Spec) -> DataFrame:
    """One row per business key: ``key, _lo (struct of tracked), _conflict``.

    Exact repeats collapse; a key whose rows differ in any column of the
    snapshot, tracked or not, gets ``_conflict`` true.
    The aggregation is partial before the shuffle, so a key holding a large
    share of the rows costs no more than any other.
    """
    key = F.col(spec.business_key)
    if spec.null_keys == "error":
        snapshot = snapshot.where(
            F.assert_true(key.isNotNull(), F.lit(f"NULL {spec.business_key} in snapshot")).isNull()
        )
    else:
        snapshot = snapshot.where(key.isNotNull())
    row = F.struct(*[F.col(c) for c in spec.tracked])
    # A NULL adds nothing to a hash, so which columns are NULL is hashed too.
    others = [F.col(c) for c in snapshot.columns if c not in (spec.business_key, *spec.tracked)]
    rest = F.xxhash64(*others, *[c.isNull() for c in others]) if others else F.lit(0)
    return (
        snapshot.groupBy(spec.business_key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.min(rest).alias("_least"), F.max(rest).alias("_most"))
        .select(spec.business_key, "_lo",
                (~F.col("_lo").eqNullSafe(F.col("_hi")) | (F.col("_least") != F.col("_most"))).alias("_conflict"))
    )


def classify(current: DataFrame, snapshot: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Full outer join of current versions with the snapshot, one row per key.

    Columns: the business key, ``c_*`` (current version: surrogate key,
    tracked columns, start date), ``s_*`` (snapshot values), ``change_class``
    in new/changed/deleted/unchanged, and ``_conflict``.
    """
    bk = spec.business_key
    cur = current.where(F.col(FLAG) == "Y").select(
        F.col(bk).alias("_vl_ck"),
        F.col(spec.surrogate_key).alias("c__sk"),
        *[F.col(c).alias(f"c_{c}") for c in spec.tracked],
        F.col(START).alias("c__start"),
    )
    snap = keyed_snapshot(snapshot, spec).select(
        F.col(bk).alias("_vl_sk"),
        *[F.col(f"_lo.{c}").alias(f"s_{c}") for c in spec.tracked],
        F.lit(True).alias("s__present"),
        "_conflict",
    )
    joined = cur.join(snap, cur["_vl_ck"] == snap["_vl_sk"], "full")
    in_cur = F.col("c__sk").isNotNull()
    in_snap = F.col("s__present").isNotNull()
    if spec.compare == "hash":
        same = fingerprint(*[F.col(f"c_{c}") for c in spec.tracked]) == fingerprint(
            *[F.col(f"s_{c}") for c in spec.tracked]
        )
    else:
        same = F.lit(True)
        for c in spec.tracked:
            same = same & F.col(f"c_{c}").eqNullSafe(F.col(f"s_{c}"))
    cls = (
        F.when(~in_cur, "new")
        .when(~in_snap, "deleted")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return joined.select(
        F.coalesce(F.col("_vl_ck"), F.col("_vl_sk")).alias(bk),
        "c__sk", *[f"c_{c}" for c in spec.tracked], "c__start",
        *[f"s_{c}" for c in spec.tracked],
        cls.alias("change_class"),
        F.coalesce(F.col("_conflict"), F.lit(False)).alias("_conflict"),
    )


@dataclass
class Scd2Step:
    """What one day changes: the versions that it closes and those that it opens."""

    closed_rows: DataFrame
    opened_rows: DataFrame
    closed: int
    opened: int
    max_key: int

    def carried(self, current: DataFrame, spec: Scd2Spec) -> DataFrame:
        """The open versions before the day that it leaves open."""
        rows = current.where(F.col(FLAG) == "Y").select(*spec.columns)
        if not self.closed:
            return rows
        return rows.join(self.closed_rows.select(spec.surrogate_key), spec.surrogate_key, "left_anti").select(*spec.columns)


def apply_day(current: DataFrame, snapshot: DataFrame, spec: Scd2Spec, day,
              max_key: int, held: DataFrame | None = None) -> Scd2Step:
    """Versions that day ``day`` closes and opens.

    ``current`` holds the open versions (flag ``'Y'``) of the dimension;
    ``max_key`` is the highest surrogate key ever issued. Keys in ``held`` (one column)
    that the snapshot lacks are not taken as deleted. Only changed rows are
    written on the way, so a day costs little more than reading its snapshot.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    bk, sk = spec.business_key, spec.surrogate_key
    rows = classify(current, snapshot, spec).where((F.col("change_class") != "unchanged") | F.col("_conflict"))
    if held is not None:
        keys = held.select(F.col(held.columns[0]).alias("_held")).distinct()
        rows = (rows.join(keys, rows[bk] == keys["_held"], "left")
                .where((F.col("change_class") != "deleted") | F.col("_held").isNull()).drop("_held"))
    cls = materialize(rows, "changed")
    stats = cls.groupBy("change_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("_conflict"), F.col(bk))).alias("bad")).collect()
    bad = [r["bad"] for r in stats if r["bad"] is not None]
    if bad:
        raise DuplicateKeyError(f"{bk}={bad[0]!r} has two different rows in the snapshot of {day}")
    counts = {r["change_class"]: r["n"] for r in stats}
    c = F.col("change_class")
    closed = cls.where(c.isin("changed", "deleted")).select(
        F.col("c__sk").alias(sk), F.col(bk),
        *[F.col(f"c_{t}").alias(t) for t in spec.tracked],
        F.col("c__start").alias(START), F.lit(day).alias(END), F.lit("N").alias(FLAG),
    )
    to_open = cls.where(c.isin("new", "changed")).select(
        F.col(bk), *[F.col(f"s_{t}").alias(t) for t in spec.tracked]
    )
    numbered = number_rows(to_open, [bk], sk, start=max_key, known_rows=counts.get("new", 0) + counts.get("changed", 0))
    opened = numbered.frame.select(
        F.col(sk), F.col(bk), *spec.tracked,
        F.lit(day).alias(START), F.lit(None).cast("date").alias(END), F.lit("Y").alias(FLAG),
    )
    return Scd2Step(closed, opened, counts.get("changed", 0) + counts.get("deleted", 0), numbered.count,
                    max_key + numbered.count)


def empty_dimension(spark, spec: Scd2Spec, snapshot_schema: StructType) -> DataFrame:
    return spark.createDataFrame([], dimension_schema(spec, snapshot_schema))


def apply_snapshot(previous: DataFrame | None, snapshot: DataFrame, spec: Scd2Spec, day) -> DataFrame:
    """The whole next state of a dimension: earlier closed versions plus the
    versions day ``day`` closes, carries and opens.

    ``previous`` is the dimension before the day, or None for a first load, in which
    every key becomes a current version numbered 1..n in key order.
    """
    if previous is None:
        previous = empty_dimension(snapshot.sparkSession, spec, snapshot.select(spec.business_key, *spec.tracked).schema)
    max_key = previous.agg(F.coalesce(F.max(spec.surrogate_key), F.lit(0))).collect()[0][0]
    current = previous.where(F.col(FLAG) == "Y")
    step = apply_day(current, snapshot, spec, day, int(max_key))
    return (previous.where(F.col(FLAG) == "N").select(*spec.columns).unionByName(step.closed_rows)
            .unionByName(step.carried(current, spec)).unionByName(step.opened_rows))


def initial_load(snapshot: DataFrame, spec: Scd2Spec, day) -> DataFrame:
    """First load: every key becomes a current version numbered 1..n in key order."""
    return apply_snapshot(None, snapshot, spec, day)


def valid_on(dim: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: start <= day < end (or no end)."""
    d = F.lit(dt.date.fromisoformat(day) if isinstance(day, str) else day)
    return dim.where((F.col(START) <= d) & (F.col(END).isNull() | (d < F.col(END))))


def classify_snapshots(previous: DataFrame, current: DataFrame, key: str,
                       tracked: list[str]) -> DataFrame:
    """Each key of two consecutive snapshots as new, changed, deleted or
    unchanged (tracked values compared with NULL equal only to NULL).

    Both snapshots are reduced to one row per key before the join; a key
    with two different rows on one day raises ``DuplicateKeyError``.
    """
    spec = Scd2Spec("_unused", key, tuple(tracked))
    prev = keyed_snapshot(previous, spec).select(
        F.col(key).alias("_p_key"), F.col("_lo").alias("_p"), F.col("_conflict").alias("_p_bad"))
    cur = keyed_snapshot(current, spec).select(
        F.col(key).alias("_c_key"), F.col("_lo").alias("_c"), F.col("_conflict").alias("_c_bad"))
    joined = prev.join(cur, prev["_p_key"] == cur["_c_key"], "full")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"_p.{c}").eqNullSafe(F.col(f"_c.{c}"))
    cls = (
        F.when(F.col("_p_key").isNull(), "new")
        .when(F.col("_c_key").isNull(), "deleted")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    bad = F.coalesce(F.col("_p_bad"), F.lit(False)) | F.coalesce(F.col("_c_bad"), F.lit(False))
    return joined.select(
        F.coalesce("_p_key", "_c_key").alias(key),
        F.when(bad, F.raise_error(F.lit(f"a {key} has two different rows on one day")))
        .otherwise(cls).alias("change_class"),
    )
