"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines of a text are hashed together. A window found
before, in an earlier document (by id) or further up in the same one, is a
repeat, and the lines that repeats cover are removed. The first occurrence of a
passage always stays.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import keyed_texts, per_row, read_table, same_row, text_or_empty
from vaultline.session import materialize

WINDOW_LINES = 3
#: A window that makes up more than one in so many of all windows is frequent.
FREQUENT_MARKS = 1000


def line_windows(text: str, lines: int = WINDOW_LINES) -> list[tuple[int, int, bytes]]:
    """First line, last line and 128-bit hash of each window of a text.

    Lines end at a newline and are compared without the white space around
    them. Blank lines are passed over, so they neither break nor fill a window.
    """
    held = [(i, line) for i, line in enumerate(map(str.strip, text.split("\n"))) if line]
    return [(held[i][0], held[i + lines - 1][0],
             xxhash.xxh128_digest("\n".join(line for _, line in held[i:i + lines]).encode()))
            for i in range(len(held) - lines + 1)]


def cut_lines(text: str, firsts: list[int] | None, lasts: list[int] | None) -> tuple[str, int]:
    """The text without the lines of the given windows, and how many went.

    Windows may overlap; their covered positions are merged in one pass. Blank
    lines inside a removed passage go with it.
    """
    if not firsts:
        return text, 0
    lines = text.split("\n")
    kept, at = [], 0
    for first, last in sorted(zip(firsts, lasts, strict=True)):
        kept += lines[at:first]
        at = max(at, last + 1)
    kept += lines[at:]
    return "\n".join(kept), len(lines) - len(kept)


def join_marks(windows: DataFrame, marks: DataFrame, often: int) -> DataFrame:
    """``windows`` with what ``marks`` knows of their mark; windows of other marks go.

    Marks found more than ``often`` times are sent to the windows, so that those stay
    where they are and do not meet in one task. With ``often`` as a share of all
    windows there are fewer than FREQUENT_MARKS such marks.
    """
    frequent = F.broadcast(marks.where(F.col("times") > often))
    rare = windows.join(frequent.select("mark"), "mark", "left_anti").join(marks.where(F.col("times") <= often), "mark")
    return windows.join(frequent, "mark").unionByName(rare)


def repeated_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``doc_id``, ``text_key``, ``firsts`` and ``lasts``: the windows of each
    document that stand elsewhere earlier."""
    def run(batches):
        for batch in batches:
            found = [(doc, key, first, last, mark)
                     for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                     for first, last, mark in line_windows(text, lines)]
            for start in range(0, len(found), 50_000):
                columns = zip(*found[start:start + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                                 schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()),
                        ("last", pa.int32()), ("mark", pa.binary())])
    windows = materialize(keyed_texts(docs).mapInArrow(
        run, "doc_id long, text_key long, first int, last int, mark binary"), "line-windows")
    # Only windows found twice go on, so the ordering below works on few rows.
    twice = materialize(windows.groupBy("mark").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "marks")
    often = windows.count() // FREQUENT_MARKS
    met = materialize(join_marks(windows, twice, often), "repeated-windows")
    place = F.struct("doc_id", "text_key", "first")
    earliest = materialize(met.groupBy("mark", "times").agg(F.min(place).alias("earliest")), "earliest-windows")
    return (join_marks(met.drop("times"), earliest, often).where(place != F.col("earliest"))
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
            .select("doc_id", "text_key", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts")))


def remove_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``doc_id``, ``text`` and ``n_removed`` (lines) of each document, cleaned.

    A text with fewer than three lines that are not blank has no window and
    stays whole. Rows with a NULL id count as the earliest. Rows repeated with
    the same id and text are one document, cleaned alike. A NULL text is empty.
    """
    rows, repeats = keyed_texts(docs), repeated_windows(docs, lines)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_removed", pa.int64())])
    return (rows.join(repeats, same_row(rows, repeats), "left")
            .select(rows["doc_id"], "text", "firsts", "lasts")
            .mapInArrow(per_row(cut_lines, schema, keep=1), "doc_id long, text string, n_removed long"))


def clean_lines_in_place(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and, where there is
    such a column, ``n_chars`` set to the new length. All rows stay."""
    repeats = repeated_windows(docs, lines).select(
        F.col("doc_id").alias("_of_id"), F.col("text_key").alias("_of_key"),
        F.col("firsts").alias("_firsts"), F.col("lasts").alias("_lasts"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_of_id")) & (F.xxhash64(text_or_empty()) == F.col("_of_key"))

    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        return pd.Series([text if first is None else cut_lines(text, list(first), list(last))[0]
                          for text, first, last in zip(texts, firsts, lasts, strict=True)], dtype=object)

    cleaned = docs.join(repeats, same, "left").withColumn(
        "text", F.pandas_udf(cut, "string")(text_or_empty(), "_firsts", "_lasts"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of three lines seen earlier."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
