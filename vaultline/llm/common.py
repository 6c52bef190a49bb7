"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (any path Spark can read)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The text column as a string, with NULL as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` of each row.

    The pair (doc_id, text_key) names a row by its content, so it is the same
    whenever a lost task is run again. Rows repeated with the same id and text
    share it, and get the same result.
    """
    text = text_or_empty()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("text_key"), text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the row name of ``keyed_texts``; a NULL id equals NULL."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def per_row(function: Callable[..., tuple], schema: pa.Schema, keep: int = 0
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that calls ``function`` on each row's values.

    The first ``keep`` columns go through as they are; ``function`` gets the
    others and returns the rest of ``schema``. Results leave in slices of at
    most 1,000 rows or about 16 MB, so long texts do not pile up in memory.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            start, size, rows = 0, 0, []

            def flush(stop: int) -> pa.RecordBatch:
                kept = [batch.column(i).slice(start, stop - start).cast(schema.field(i).type)
                        for i in range(keep)]
                made = [pa.array(values, schema.field(keep + i).type)
                        for i, values in enumerate(zip(*rows, strict=True))]
                return pa.RecordBatch.from_arrays(kept + made, schema=schema)

            for i in range(batch.num_rows):
                row = function(*(column[i].as_py() for column in batch.columns[keep:]))
                rows.append(row)
                size += sum(len(x) for x in row if isinstance(x, (bytes, str)))
                if len(rows) >= 1000 or size > 16_000_000:
                    yield flush(i + 1)
                    start, size, rows = i + 1, 0, []
            if rows:
                yield flush(batch.num_rows)

    return batches


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` word hashes that start at each position.

    Built by doubling: runs of 1, 2, 4... words are combined, so the work per
    position grows with the logarithm of the length.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, power, size = np.zeros(n, np.uint64), 0, words, 1
    factor = _FACTOR
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                total = total * factor + power[done:done + n]
                done += size
            if size * 2 > length:
                break
            power = power[:-size] * factor + power[size:]
            factor = factor * factor
            size *= 2
        total ^= total >> np.uint64(32)
        total *= np.uint64(0xD6E8FEB86659FD93)
        return total ^ (total >> np.uint64(29))
