"""Running sums and maxima within groups of any size.

A window function takes a whole group into one task. Here rows are ordered by
range over the cluster, each part works on its own slice, and what earlier parts
hold of the same group is added from one row for each part and group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.session import materialize


def running(rows: DataFrame, group: str, order: list[str], value: str, name: str, largest: bool = False) -> DataFrame:
    """``rows`` with ``name``: the sum (or the largest) of ``value`` over the rows
    that come earlier in the same group.

    ``group`` and ``value`` are longs without NULL, and for maxima ``value`` is
    -1 or more. Before the first row the result is 0, or -1 for maxima.
    """
    schema = T.StructType([*rows.schema, T.StructField("_part", T.IntegerType()), T.StructField("_inside", T.LongType())])
    none = -1 if largest else 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, held = TaskContext.get().partitionId(), None, none
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, values = batch.column(group).to_numpy(), batch.column(value).to_numpy()
            starts = np.flatnonzero(np.insert(groups[1:] != groups[:-1], 0, True))
            inside = np.empty(len(values), np.int64)
            if largest:
                for start, end in zip(starts, np.append(starts[1:], len(values)), strict=True):
                    first = held if start == 0 and groups[0] == last else none
                    inside[start:end] = np.maximum.accumulate(np.insert(values[start:end - 1], 0, first))
                held = max(int(inside[-1]), int(values[-1]))
            else:
                before = np.cumsum(values) - values
                inside[:] = before - np.repeat(before[starts], np.diff(np.append(starts, len(values))))
                if groups[0] == last:
                    inside[:starts[1] if len(starts) > 1 else None] += held
                held = int(inside[-1] + values[-1])
            last = groups[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(values), part, np.int32)), pa.array(inside)],
                [*batch.schema.names, "_part", "_inside"])

    done = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                       .mapInArrow(scan, schema), "running")
    both = F.max if largest else F.sum
    parts = done.groupBy(group, "_part").agg(both(value).alias("_all"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that go on in a later part need anything: one for each part at most.
    carried = parts.withColumn("_before", both("_all").over(earlier)).where("_before is not null").select(group, "_part", "_before")
    joined = done.join(F.broadcast(carried), [group, "_part"], "left")
    total = (F.greatest("_inside", F.coalesce("_before", F.lit(none))) if largest
             else F.col("_inside") + F.coalesce("_before", F.lit(0)))
    return joined.select(*(F.col(c) for c in rows.columns), total.cast("long").alias(name))
