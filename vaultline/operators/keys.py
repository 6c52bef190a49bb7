"""Gap-free, ordered surrogate keys at any scale.

``row_number()`` over a window without a partition moves every row into one
task. Instead the rows are range-partitioned on the ordering columns and
sorted within each partition, so partition ``i`` holds exactly the ``i``-th
slice of the global order. In that same pass each row is labelled with its
partition index and its position inside the partition (from
``monotonically_increasing_id``: partition index in the upper bits, position
in the lower 33 bits), and the labelled rows are written once to shared
scratch storage. The only values that reach the driver are the row counts
per partition label, from which the offset of every partition follows.
Labels and counts come from the same materialized data, so the numbering is
exact: 1..n with no gap or repeat, whatever the sampled range boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize

_POS_BITS = 33


@dataclass(frozen=True)
class Numbered:
    """Rows with their new key column, and how many rows were numbered."""

    frame: DataFrame
    count: int


def _order(cols) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


#: So many rows are numbered in one task, without writing them first.
ONE_TASK_ROWS = 100_000


def number_rows(df: DataFrame, order_by, name: str, start: int = 0,
                partitions: int | None = None, known_rows: int | None = None) -> Numbered:
    """Add column ``name`` numbering rows ``start+1 .. start+n`` in ascending
    order of ``order_by`` (NULLs first, strings in byte order).

    Rows that tie on every ordering column get consecutive numbers in an
    unspecified order; pass a unique ordering for a deterministic result.
    ``known_rows`` is the number of rows, if the caller knows it already.
    """
    spark = df.sparkSession
    order = _order(order_by)
    if known_rows is not None and known_rows <= ONE_TASK_ROWS:
        ordered = df.repartition(1).sortWithinPartitions(*order)
        return Numbered(ordered.withColumn(name, F.monotonically_increasing_id() + F.lit(start + 1).cast("long")), known_rows)
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    pid = F.spark_partition_id()
    tagged = materialize(ranged.sortWithinPartitions(*order).select(
        "*",
        pid.alias("_vl_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POS_BITS)).alias("_vl_pos"),
    ), "numbering")
    # One row per non-empty partition: bounded by the partition count.
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy("_vl_pid").agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], start
    for p, n in counts:
        offsets.append((p, running))
        running += n
    total = running - start
    if not offsets:
        return Numbered(df.withColumn(name, F.lit(None).cast("long")).limit(0), 0)
    offset_df = spark.createDataFrame(offsets, "_vl_pid int, _vl_offset long")
    numbered = (
        tagged.join(F.broadcast(offset_df), "_vl_pid")
        .withColumn(name, (F.col("_vl_offset") + F.col("_vl_pos") + F.lit(1)).cast("long"))
        .drop("_vl_pid", "_vl_pos", "_vl_offset")
    )
    return Numbered(numbered, total)

