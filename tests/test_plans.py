"""Plan checks: no Python UDFs, day filters reach the Parquet scan, no
single-partition window over an entity table."""

from __future__ import annotations

import datetime as dt
import re

from vaultline.operators.merge import earliest_by_key, latest_by_key
from vaultline.plans import facts, reports
from vaultline.sources.extracts import read_extract, read_snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transfer_fact_pushes_day_filter_and_uses_no_python(spark, small_dir):
    ft = read_extract(spark, small_dir, "funds_transfers")
    codes = spark.createDataFrame([("x", "Y")], "service_type_code string, dtf_current_flag string")
    names = spark.createDataFrame([("x", "Y")], "service_name_code string, dtf_current_flag string")
    chans = spark.createDataFrame([("x", "Y")], "channel_code string, dtf_current_flag string")
    det = spark.createDataFrame([("x", "d", "Y")],
                                "service_name_code string, service_detail string, dtf_current_flag string")
    df = facts.fact_funds_transfer(ft, dt.date(2026, 3, 3), codes, names, chans, det)
    plan = _plan(df)
    assert "PushedFilters" in plan and "booking_date" in plan.split("PushedFilters")[1][:400]
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_snapshot_read_prunes_columns_and_pushes_day(spark, small_dir):
    df = read_snapshot(spark, small_dir, "customers", "2026-03-03").select("customer_id")
    plan = _plan(df)
    assert "ReadSchema: struct<customer_id:string,extract_date:date>" in plan
    assert "extract_date" in plan.split("PushedFilters")[1][:200]


def test_surrogate_keys_use_range_partitioning_not_a_global_window(spark, small_dir):
    df = reports.customer_surrogate_keys(read_snapshot(spark, small_dir, "customers", "2026-03-04"))
    plan = _plan(df)
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_latest_rows_are_sorted_by_the_hash_of_their_key(spark):
    # Numbers alone would be aggregated without a sort.
    feed = spark.createDataFrame([("FT0001", 1, "old"), ("FT0001", 2, "new"), ("FT0002", 1, "x"), (None, 1, "a"), (None, 2, "b")],
                                 "k string, t int, s string")
    for pick, expected in ((latest_by_key, [("FT0001", 2, "new"), ("FT0002", 1, "x"), (None, 2, "b")]),
                           (earliest_by_key, [("FT0001", 1, "old"), ("FT0002", 1, "x"), (None, 1, "a")])):
        df = pick(feed, "k", "t")
        sorts = re.findall(r"Sort \[\w+#\d+(L?)", _plan(df))
        assert sorts and set(sorts) == {"L"}  # by a long, not by the text
        assert {tuple(r) for r in df.collect()} == set(expected)
