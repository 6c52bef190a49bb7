"""Scenario tests of the generic operators on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.functions.columns import fingerprint, padded_code, prefixed_code, strict_date
from vaultline.operators.keys import number_rows
from vaultline.operators.merge import latest_by_key, merge_upsert
from vaultline.operators.quality import Check, quarantine, run_checks
from vaultline.operators.scd2 import (
    DuplicateKeyError, Scd2Spec, apply_snapshot, classify_snapshots, initial_load, valid_on,
)

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
SPEC = Scd2Spec("sk", "k", ("a", "b"))


def snap(spark, rows):
    return spark.createDataFrame(rows, "k string, a string, b int")


def test_number_rows_is_gap_free_in_byte_order(spark):
    keys = ["0001", "01", "1", "a", "B", "é", "10", "2"] * 3
    df = spark.createDataFrame([(k,) for k in keys], "k string").distinct()
    out = number_rows(df, ["k"], "n", start=5, partitions=4)
    rows = sorted(out.frame.collect(), key=lambda r: r.n)
    assert out.count == len(set(keys))
    assert [r.n for r in rows] == list(range(6, 6 + len(set(keys))))
    assert [r.k for r in rows] == sorted(set(keys), key=lambda s: s.encode())


def test_number_rows_nulls_first_and_empty_input(spark):
    df = spark.createDataFrame([(None,), ("x",), ("a",)], "k string")
    rows = {r.k: r.n for r in number_rows(df, ["k"], "n").frame.collect()}
    assert rows == {None: 1, "a": 2, "x": 3}
    empty = number_rows(df.limit(0), ["k"], "n")
    assert empty.count == 0 and empty.frame.count() == 0


def test_scd2_every_transition(spark):
    day1 = snap(spark, [("k1", "x", 1), ("k2", "y", None), ("k3", "z", 3)])
    dim1 = initial_load(day1, SPEC, D1)
    assert sorted((r.sk, r.k) for r in dim1.collect()) == [(1, "k1"), (2, "k2"), (3, "k3")]
    # k1 changes, k2 unchanged (NULL equals NULL), k3 deleted, k4 new, k0 new sorts first.
    day2 = snap(spark, [("k1", "x2", 1), ("k2", "y", None), ("k4", "w", 4), ("k0", "v", 0),
                        ("k2", "y", None)])
    dim2 = apply_snapshot(dim1, day2, SPEC, D2)
    rows = {(r.sk, r.k): r for r in dim2.collect()}
    assert rows[(1, "k1")].dtf_end_date == D2 and rows[(1, "k1")].dtf_current_flag == "N"
    assert rows[(2, "k2")].dtf_end_date is None and rows[(2, "k2")].dtf_current_flag == "Y"
    assert rows[(3, "k3")].dtf_end_date == D2 and rows[(3, "k3")].dtf_current_flag == "N"
    # new versions numbered together after the max key, in key order
    assert {k: sk for (sk, k) in rows if sk > 3} == {"k0": 4, "k1": 5, "k4": 6}
    assert rows[(5, "k1")].a == "x2" and rows[(5, "k1")].dtf_start_date == D2
    # k3 returns with a new key; nothing else changes
    day3 = day2.unionByName(snap(spark, [("k3", "z", 3)]))
    dim3 = apply_snapshot(dim2, day3, SPEC, D3)
    rows3 = {(r.sk, r.k): r for r in dim3.collect()}
    assert (7, "k3") in rows3 and rows3[(7, "k3")].dtf_current_flag == "Y"
    assert {k: v for k, v in rows3.items() if k[0] <= 6} == rows
    # properties: one current row per key, keys unique and gap-free
    current = [r.k for r in rows3.values() if r.dtf_current_flag == "Y"]
    assert len(current) == len(set(current))
    assert sorted(sk for sk, _ in rows3) == list(range(1, 8))


def test_scd2_empty_snapshot_closes_everything(spark):
    dim1 = initial_load(snap(spark, [("k1", "x", 1)]), SPEC, D1)
    dim2 = apply_snapshot(dim1, snap(spark, []), SPEC, D2)
    assert [(r.dtf_end_date, r.dtf_current_flag) for r in dim2.collect()] == [(D2, "N")]


def test_scd2_conflicting_key_is_an_error(spark):
    with pytest.raises(DuplicateKeyError):
        initial_load(snap(spark, [("k1", "x", 1), ("k1", "x", 2)]), SPEC, D1)


def test_scd2_null_keys_are_dropped(spark):
    dim = initial_load(snap(spark, [(None, "x", 1), ("k1", "x", 1)]), SPEC, D1)
    assert [r.k for r in dim.collect()] == ["k1"]


def test_hash_compare_misses_shifted_text(spark):
    spec = Scd2Spec("sk", "k", ("a", "c"), compare="hash")
    rows = "k string, a string, c string"
    dim1 = initial_load(spark.createDataFrame([("k1", "ab", "c")], rows), spec, D1)
    dim2 = apply_snapshot(dim1, spark.createDataFrame([("k1", "a", "bc")], rows), spec, D2)
    assert dim2.count() == 1
    by_value = Scd2Spec("sk", "k", ("a", "c"))
    dim2v = apply_snapshot(initial_load(spark.createDataFrame([("k1", "ab", "c")], rows), by_value, D1),
                           spark.createDataFrame([("k1", "a", "bc")], rows), by_value, D2)
    assert dim2v.count() == 2


def test_valid_on_is_half_open(spark):
    dim1 = initial_load(snap(spark, [("k1", "x", 1)]), SPEC, D1)
    dim2 = apply_snapshot(dim1, snap(spark, [("k1", "y", 1)]), SPEC, D2)
    assert [r.a for r in valid_on(dim2, D1).collect()] == ["x"]
    assert [r.a for r in valid_on(dim2, D2).collect()] == ["y"]


def test_classify_snapshots(spark):
    prev = snap(spark, [("k1", "x", 1), ("k2", "y", 2), ("k3", None, 3)])
    cur = snap(spark, [("k1", "x", 1), ("k2", "y", 9), ("k3", None, 3), ("k4", "n", 4)])
    got = {r.k: r.change_class for r in classify_snapshots(prev, cur, "k", ["a", "b"]).collect()}
    assert got == {"k1": "unchanged", "k2": "changed", "k3": "unchanged", "k4": "new"}
    got = {r.k: r.change_class for r in classify_snapshots(cur, prev, "k", ["a", "b"]).collect()}
    assert got["k4"] == "deleted"


def test_fingerprint_text_rules(spark):
    df = spark.createDataFrame(
        [("a", None, Decimal("1.50"), dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 10, 0, 0, 123), 7)],
        "s string, n string, m decimal(20,2), d date, t timestamp_ntz, i int")
    types = [f.dataType for f in df.schema.fields]
    got = df.select(fingerprint(*df.columns, dtypes=types).alias("h")).first().h
    import hashlib
    assert got == hashlib.md5("a1.502026-03-022026-03-02 10:00:007".encode()).hexdigest()


def test_codes_and_dates(spark):
    df = spark.createDataFrame([(7,), (10,), (100,)], "n int")
    assert [r.c for r in df.select(padded_code("SD", "n").alias("c")).collect()] == ["SD07", "SD10", "SD100"]
    assert [r.c for r in df.select(prefixed_code("CT0", "n").alias("c")).collect()] == ["CT07", "CT010", "CT0100"]
    texts = spark.createDataFrame([("2026-03-02",), ("3/2/2026",), ("",), (None,), ("2026-02-30",)], "s string")
    assert [r.d for r in texts.select(strict_date("s").alias("d")).collect()] == [
        dt.date(2026, 3, 2), None, None, None, None]


def test_merge_upsert(spark):
    schema = "k string, v string, keep string"
    target = spark.createDataFrame([("a", "1", "t"), ("b", "2", "t"), (None, "n", "t")], schema)
    source = spark.createDataFrame([("a", None, "s"), ("c", "3", "s"), (None, "m", "s")], schema)
    got = {tuple(r) for r in merge_upsert(target, source, "k", ("keep",)).collect()}
    assert got == {("a", None, "t"), ("b", "2", "t"), ("c", "3", "s"), (None, "m", "s"), (None, "n", "t")}


def test_latest_by_key(spark):
    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "x")],
                               "k string, t int, s string")
    assert sorted(tuple(r) for r in latest_by_key(df, "k", "t").collect()) == [("a", 3, "new"), ("b", 2, "x")]


def test_check_suite_counts_failures(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", None)], "k string, lvl int")
    rows = run_checks({"t": df}, [Check("t", "k", "unique"), Check("t", "k", "not_null"),
                                  Check("t", "lvl", "accepted_values", (1, 2))]).collect()
    assert {(r.check_name, r.failures) for r in rows} == {("unique", 2), ("not_null", 1), ("accepted_values", 1)}


def test_quarantine_reasons(spark):
    schema = "k string, v string, dob string, extract_date date"
    rows = [("a", "x", "2026-01-01", D1), ("a", "x", "2026-01-01", D1), ("a", "x", "2026-01-01", D1),
            (None, "x", None, D1), ("b", "x", "1/2/2026", D1), ("c", "1", None, D1), ("c", "2", None, D1),
            ("d", "x", "", D1)]
    tagged = quarantine(spark.createDataFrame(rows, schema), "k", date_columns=("dob",))
    counts = {}
    for r in tagged.collect():
        counts[r.reason] = counts.get(r.reason, 0) + r.copies
    assert counts == {None: 1, "repeated_row": 2, "null_key": 1, "bad_date": 2, "conflicting_key": 2}


def test_rows_differing_in_an_untracked_column_conflict(spark):
    from vaultline.operators.scd2 import DuplicateKeyError, Scd2Spec, apply_day, empty_dimension

    spec = Scd2Spec("sk", "id", ("status",))
    for first, second in ((1, 999), (None, 1)):
        rows = spark.createDataFrame([("a", "open", first), ("a", "open", second), ("b", "open", 5), ("b", "open", 5)],
                                     "id string, status string, balance int")
        with pytest.raises(DuplicateKeyError):
            apply_day(empty_dimension(spark, spec, rows.schema), rows, spec, "2026-03-02", 0)
        assert apply_day(empty_dimension(spark, spec, rows.schema), rows.where("id = 'b'"), spec, "2026-03-02", 0).opened == 1
