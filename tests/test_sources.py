"""Sources and sinks: catalog tables, partition replace, load history."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultline.sources.catalog import append_rows, create_table
from vaultline.sources.tables import HistoryTable, UnknownVersionError, write_partition


def test_create_and_append_twice(spark, tmp_path):
    schema = spark.createDataFrame([], "id int, name string, age int").schema
    table = create_table(spark, "demo_ns", "users", schema, str(tmp_path / "users"))
    rows = spark.createDataFrame([(1, "An", 30), (2, "Bình", 41)], schema)
    append_rows(rows, table)
    append_rows(rows, table)
    assert spark.table(table).count() == 4
    create_table(spark, "demo_ns", "users", schema, str(tmp_path / "users"))
    assert spark.table(table).count() == 4


def test_partition_replace_and_empty_rerun(spark, tmp_path):
    root = str(tmp_path / "fact")
    day1 = spark.createDataFrame([("a",), ("b",)], "v string")
    assert write_partition(day1, root, "d", dt.date(2026, 1, 1)) == 2
    assert write_partition(day1.limit(1), root, "d", dt.date(2026, 1, 1)) == 1
    assert write_partition(day1.limit(0), root, "d", dt.date(2026, 1, 2)) == 0
    assert not (tmp_path / "fact" / "d=2026-01-02").exists()
    assert spark.read.parquet(root).count() == 1


def test_history_table_versions(spark, tmp_path):
    schema = spark.createDataFrame([], "v string").schema
    table = HistoryTable(spark, str(tmp_path / "h"), schema)
    one = table.append(spark.createDataFrame([("a",)], schema))
    two = table.append(spark.createDataFrame([("b",), ("b",)], schema))
    three = table.replace(spark.createDataFrame([("c",)], schema))
    assert sorted(r.v for r in table.as_of_version(one).collect()) == ["a"]
    assert sorted(r.v for r in table.as_of_version(two).collect()) == ["a", "b", "b"]
    assert sorted(r.v for r in table.as_of_version(three).collect()) == ["c"]
    hist = [(r.load_id, r.operation, r.added_rows, r.total_rows) for r in table.history().collect()]
    assert hist == [(1, "append", 1, 1), (2, "append", 2, 3), (3, "replace", 1, 1)]
    times = [r.committed_at for r in table.history().collect()]
    assert times == sorted(times) and len(set(times)) == 3
    assert table.version_at(times[1]) == 2
    with pytest.raises(UnknownVersionError):
        table.as_of_version(9)
    with pytest.raises(UnknownVersionError):
        table.version_at(times[0] - dt.timedelta(days=1))


@pytest.mark.parametrize("zone", ["Asia/Ho_Chi_Minh", "America/New_York"])
def test_load_times_do_not_depend_on_the_process_zone(spark, tmp_path, monkeypatch, zone):
    import datetime as dt
    import time

    from pyspark.sql.types import LongType, StructField, StructType

    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        table = HistoryTable(spark, str(tmp_path / "zoned"), StructType([StructField("x", LongType())]))
        before = time.time_ns() // 1000
        for _ in range(3):
            table.append(spark.range(2).withColumnRenamed("id", "x"))
        at = [r[0] for r in table.loads().orderBy("load_id").selectExpr("unix_micros(committed_at)").collect()]
        assert before <= at[0] < at[1] < at[2] <= time.time_ns() // 1000
        second = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=at[1])
        assert table.as_of_timestamp(second).count() == 4
        assert table.as_of_timestamp(second.replace(tzinfo=None)).count() == 4
    finally:
        monkeypatch.undo()
        time.tzset()
