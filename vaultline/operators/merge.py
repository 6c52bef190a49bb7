"""Merging a newer snapshot into a stored table on a key.

``merge_upsert`` is what ``MERGE INTO ... WHEN MATCHED UPDATE ... WHEN NOT
MATCHED INSERT`` does, as one full outer join: matched keys take every
source column (a source NULL overwrites) except the excluded ones, new keys
are inserted, target-only keys are kept. Rows with a NULL key never match
and are kept from both sides as they are. Keys must be unique on each side;
``sources.keyed.KeyedTable`` checks this and stores the result.

``latest_by_key`` keeps, per key, the row with the greatest ordering value;
it is an aggregation with a partial (map-side) step, so a key repeated many
times is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_upsert(target: DataFrame, source: DataFrame, key: str,
                 exclude: tuple[str, ...] = ()) -> DataFrame:
    columns = target.columns
    t = target.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"t_{c}") for c in columns], F.lit(True).alias("_t"))
    s = source.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_s"))
    joined = t.join(s, t[f"t_{key}"] == s[f"s_{key}"], "full")
    in_source = F.col("_s").isNotNull()
    in_target = F.col("_t").isNotNull()
    out = []
    for c in columns:
        if c in exclude:
            value = F.when(in_target, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        else:
            value = F.when(in_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(value.alias(c))
    merged = joined.select(*out)
    null_keys = target.where(F.col(key).isNull()).unionByName(source.where(F.col(key).isNull()))
    return merged.unionByName(null_keys)


def latest_by_key(df: DataFrame, key: str, order_col: str, sorted_by_key: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows that tie on ``order_col`` must be identical (as in a feed where a
    re-send has a later arrival time); which of them is kept is then moot.
    With ``sorted_by_key`` the rows are sorted by the key itself, which a merge
    join on it can use; otherwise by its hash, which is faster.
    """
    return _one_by_key(df, key, order_col, F.max, sorted_by_key)


def earliest_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``."""
    return _one_by_key(df, key, order_col, F.min)


def _one_by_key(df: DataFrame, key: str, order_col: str, pick: Callable[[Column], Column],
                sorted_by_key: bool = False) -> DataFrame:
    """The row that ``pick`` chooses for each key.

    Picking whole rows sorts them by what they are grouped by. Keys often begin alike
    (a prefix, zeros), so comparing them is slow; their hashes mostly differ at once.
    """
    others = [order_col, *(c for c in df.columns if c not in (key, order_col))]
    grouping = [F.col(key)] if sorted_by_key else [F.xxhash64(key).alias("_hash"), F.col(key)]
    return (
        df.groupBy(*grouping).agg(pick(F.struct(*others)).alias("_row"))
        .select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
    )
