"""Upserts into a stored table with one row for each key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StructType

from vaultline.sources.keyed import KeyedTable, RepeatedKeyError

SCHEMA = StructType().add("k", "string").add("v", "string").add("first", "string").add("at", "integer")


def files(root) -> dict[str, int]:
    """Every data file under ``root`` with the time it was last changed."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def rows(table: KeyedTable, version=None) -> list[tuple]:
    return sorted((tuple(r) for r in table.read(version).collect()), key=str)


def test_an_upsert_leaves_stored_files_as_they_are(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "k")
    batch = lambda *some: spark.createDataFrame(list(some), SCHEMA)
    assert rows(table) == []
    table.upsert(batch(*[(f"k{i:02d}", "old", "a", 1) for i in range(20)]))
    before = files(tmp_path)
    assert table.upsert(batch(("k03", None, "b", 2), ("new", "x", "b", 2)), keep=("first",)) == 2
    after = files(tmp_path)
    assert before.items() <= after.items() and len(after) > len(before)
    assert len(table.parts()) == 2
    found = {r[0]: r for r in rows(table)}
    assert len(found) == 21
    assert found["k03"] == ("k03", None, "a", 2) and found["new"] == ("new", "x", "b", 2)
    assert found["k04"] == ("k04", "old", "a", 1)
    assert {r[1] for r in rows(table, 1)} == {"old"}


def test_a_repeated_key_stops_the_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "k")
    table.upsert(spark.createDataFrame([("a", "1", None, 1)], SCHEMA))
    before = files(tmp_path)
    with pytest.raises(RepeatedKeyError):
        table.upsert(spark.createDataFrame([("a", "2", None, 1), ("a", "3", None, 1)], SCHEMA))
    assert files(tmp_path) == before and rows(table) == [("a", "1", None, 1)]


def test_rows_without_a_key_are_all_kept(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "k")
    for value in ("x", "y"):
        table.upsert(spark.createDataFrame([(None, value, None, 1), (None, value, None, 1), ("a", value, None, 1)], SCHEMA))
    assert rows(table) == sorted([(None, "x", None, 1)] * 2 + [(None, "y", None, 1)] * 2 + [("a", "y", None, 1)], key=str)


def test_the_newest_row_counts_in_any_order_of_batches(spark, tmp_path):
    batches = [[("a", "1", None, 1), ("a", "2", None, 2), ("b", "1", None, None)], [("a", "5", None, 5), ("c", "1", None, 1)],
               [("b", "3", None, 3), ("a", "4", None, 4)], [("c", "tie", None, 1)]]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "k", newest_by="at")
    for batch in batches:
        table.upsert(spark.createDataFrame(batch, SCHEMA))
    expected = [("a", "5", None, 5), ("b", "3", None, 3), ("c", "1", None, 1)]
    assert rows(table) == expected
    version = table.version()
    for batch in batches:
        assert table.upsert(spark.createDataFrame(batch, SCHEMA)) == version
    assert rows(table) == expected


def test_many_small_batches_stay_in_few_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "k")
    for i in range(9):
        table.upsert(spark.createDataFrame([(f"k{i}", "new", None, i), ("shared", str(i), None, i)], SCHEMA))
        assert len(table.parts()) <= 4
    named = {part["path"] for version in range(1, 10) for part in table.parts(version)}
    assert {os.path.basename(path) for path in named} == set(os.listdir(tmp_path / "parts"))
    assert rows(table) == [*((f"k{i}", "new", None, i) for i in range(9)), ("shared", "8", None, 8)]


def test_stored_rows_are_not_shuffled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "k", newest_by="at")
    for at, n in enumerate((40, 10, 4)):
        table.upsert(spark.createDataFrame([(f"k{i}", "x", None, at) for i in range(n)], SCHEMA))
    assert len(table.parts()) == 3
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    assert {r[0]: r[3] for r in rows(table)} == {f"k{i}": 2 if i < 4 else 1 if i < 10 else 0 for i in range(40)}
