"""Late, missed, interrupted and repeated loads leave the warehouse as if all had gone well."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.scd2 import Scd2Spec, apply_snapshot
from vaultline.plans import jobs, reports
from vaultline.plans.daily import FACTS, DailyLoad, apply_snapshot_day, catch_up, rerun_day, roll_back
from vaultline.plans.dimensions import DIMENSIONS
from vaultline.sources.csv_extracts import land_csv_extracts, spans_lines, write_csv_extract
from vaultline.sources.extracts import extract_days, read_extract
from vaultline.sources.schemas import EXTRACT_SCHEMAS
from vaultline.sources.warehouse import OutOfOrderError, Warehouse


def differences(one: Warehouse, other: Warehouse, day: dt.date | None = None) -> set[str]:
    """The dimensions and facts whose rows differ, after ``day`` or after all days."""
    pairs = [(d.name, one.dimension(d.name, day), other.dimension(d.name, day)) for d in DIMENSIONS]
    pairs += [(f, one.read_day(f, day), other.read_day(f, day)) for f in FACTS]
    rows = reduce(DataFrame.unionByName, (reports.partition_changes(a, b).withColumn("name", F.lit(n)) for n, a, b in pairs)).collect()
    assert len(rows) == 25 and all(r.rows_before for r in rows)
    return {r.name for r in rows if r.rows_added or r.rows_removed}


@pytest.fixture(scope="module")
def in_order(spark, small_dir) -> Warehouse:
    return jobs.stored_warehouse(spark, small_dir)


@pytest.fixture(scope="module")
def repaired(spark, small_dir, tmp_path_factory) -> Warehouse:
    """Loaded with one day missing, the last one interrupted, and then caught up."""
    first, missed, last = extract_days(spark, small_dir)
    root = str(tmp_path_factory.mktemp("repaired"))
    DailyLoad(Warehouse(spark, root), small_dir, first).run()
    DailyLoad(Warehouse(spark, root), small_dir, last).run(stop_after=17)
    assert Warehouse(spark, root).days(FACTS[0]) == [first]  # an open load is not visible
    wh = Warehouse(spark, root)
    DailyLoad(wh, small_dir, last).run()
    with pytest.raises(OutOfOrderError):
        DailyLoad(wh, small_dir, missed).run()
    catch_up(wh, small_dir, missed)
    return wh


def test_caught_up_warehouse_equals_one_loaded_in_order(spark, small_dir, in_order, repaired):
    assert differences(in_order, repaired) == set()
    commits = len(repaired.log())
    catch_up(repaired, small_dir, extract_days(spark, small_dir)[1])
    assert len(repaired.log()) == commits == 3


def test_reruns_replace_only_their_facts(spark, small_dir, in_order, repaired, monkeypatch):
    first = extract_days(spark, small_dir)[0]
    build = DailyLoad.build_fact
    fail = lambda self, name: build(self, name) if name != "fact_pd_payment_due" else 1 / 0
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(DailyLoad, "build_fact", fail)
        rerun_day(repaired, small_dir, first)
    # Other readers still see the old day, and the next try finishes the job.
    reader = Warehouse(spark, repaired.root)
    assert len(reader.log()) == 3 and differences(in_order, reader, first) == set()
    old = {fact: reader.record(fact, first)["path"] for fact in FACTS}
    rerun_day(repaired, small_dir, first)
    assert all(repaired.record(fact, first)["path"] != path for fact, path in old.items())
    assert differences(in_order, Warehouse(spark, repaired.root)) == set()
    history = repaired.history().collect()
    assert len(history) == 4 * 25
    assert len({r.committed_at for r in history}) == 4
    count = {(r.commit_id, r.table_name): r.row_count for r in history}
    assert all(count[4, d.name] == count[3, d.name] for d in DIMENSIONS)


def test_a_day_taken_back_leaves_no_trace(spark, small_dir, in_order, repaired):
    first, second, _ = extract_days(spark, small_dir)
    for _ in range(2):
        roll_back(repaired, second)
        assert repaired.days("dim_customer") == repaired.days(FACTS[0]) == [first]
        assert differences(in_order, repaired, first) == set()


def test_stored_versions_equal_history_built_in_memory(spark, tmp_path):
    spec = Scd2Spec("id", "key", ("value", "other"))
    draw, rows, whole = random.Random(5), {}, None
    wh = Warehouse(spark, str(tmp_path))
    for i in range(9):
        day = dt.date(2026, 1, 1 + i)
        if i not in (4, 8):  # days without changes
            rows |= {f"k{draw.randrange(30)}": (draw.choice("abc"), None) for _ in range(12)}
            rows = {k: v for k, v in rows.items() if draw.random() < 0.9}
        snapshot = spark.createDataFrame([(k, *v) for k, v in rows.items()], "key string, value string, other string")
        whole = apply_snapshot(whole, snapshot, spec, day)
        whole = spark.createDataFrame(whole.collect(), whole.schema)
        wh.begin()
        apply_snapshot_day(wh, "dim", spec, snapshot, day)
        wh.commit(day)
        got = Warehouse(spark, str(tmp_path)).dimension("dim")
        assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
        assert wh.record("dim", day)["row_count"] == whole.count()
    assert wh.record("dim", dt.date(2026, 1, 5))["path"] is None and wh.record("dim", dt.date(2026, 1, 9))["path"] is None
    assert any(wh.record("dim", d)["full"] for d in wh.days("dim")[1:])


def test_outcomes_add_up_to_source_and_facts(spark, small_dir, in_order):
    rows = jobs.fact_source_reconciliation(spark, small_dir).collect()
    total, loaded = {}, {}
    for r in rows:
        total[r.table_name, r.run_date] = total.get((r.table_name, r.run_date), 0) + r["rows"]
        if r.outcome == "loaded":
            loaded[r.table_name, r.run_date] = r["rows"]
    source = {"fact_deposit_balance": "deposit_accounts", "fact_payment_balance": "payment_accounts", "fact_loan_and_deposit": "loans",
              "fact_security_value": "securities", "fact_pd_payment_due": "payment_dues"}
    for day in extract_days(spark, small_dir):
        for fact in FACTS:
            assert loaded[fact, day] == in_order.record(fact, day)["row_count"]
        for fact, table in source.items():
            assert total[fact, day] == read_extract(spark, small_dir, table).where(F.col("extract_date") == F.lit(day)).count()
        for fact, table, at in (("fact_funds_transfer", "funds_transfers", "booking_date"), ("fact_card_transaction", "card_transactions", "transaction_date")):
            assert total[fact, day] == read_extract(spark, small_dir, table).where(F.to_date(at) == F.lit(day)).count()


def test_csv_extracts_keep_every_value(spark, data_root, tmp_path):
    rows = {t: read_extract(spark, f"{data_root}/odd", t) for t in EXTRACT_SCHEMAS}
    awkward = ["a,b", 'say "x"', " padded ", "", None, "two\nlines", "cr\rhere", "crlf\r\nhere", "\\", '"', "tab\t", "é", "0012", "\\n"]
    schema = EXTRACT_SCHEMAS["industries"]
    made = [tuple(value if f.dataType.typeName() == "string" else None for f in schema.fields) for value in awkward]
    rows["industries"] = rows["industries"].unionByName(spark.createDataFrame(made, schema))
    for table, frame in rows.items():
        write_csv_extract(frame, f"{tmp_path}/csv/{table}.csv")
    land_csv_extracts(spark, f"{tmp_path}/csv", f"{tmp_path}/typed", EXTRACT_SCHEMAS)
    for table, frame in rows.items():
        changes = reports.partition_changes(frame, read_extract(spark, f"{tmp_path}/typed", table)).first()
        assert changes.rows_before == changes.rows_after and not changes.rows_added, table
    assert spans_lines(spark, f"{tmp_path}/csv/industries.csv") and not spans_lines(spark, f"{tmp_path}/csv/branches.csv")


def test_rows_set_aside_neither_stop_a_day_nor_delete_their_key(spark, small_dir, tmp_path, data_root):
    # A day 2 made up for the test: one customer has a bad date, one comes in two versions, one is gone.
    tables = {t: read_extract(spark, f"{data_root}/sf0.001", t) for t in EXTRACT_SCHEMAS}
    first, second, _ = extract_days(spark, f"{data_root}/sf0.001")
    day = tables["customers"].where((F.col("extract_date") == F.lit(first)) & F.col("customer_id").isNotNull()).distinct()
    good = day.where(F.coalesce(F.try_to_date("date_of_birth", "yyyy-MM-dd").isNotNull(), F.lit(False)))
    bad, twice, gone = [r[0] for r in good.select("customer_id").orderBy("customer_id").limit(3).collect()]
    c = F.col("customer_id")
    changed = good.where(c != gone).withColumn("date_of_birth", F.when(c == bad, "1/2/1990").otherwise(F.col("date_of_birth")))
    changed = changed.unionByName(good.where(c == twice).withColumn("name", F.lit("Somebody Else")))
    tables["customers"] = good.unionByName(changed.withColumn("extract_date", F.lit(second)))
    for table, rows in tables.items():
        upto = rows.where(F.col("extract_date") <= F.lit(second)) if "extract_date" in rows.columns else rows
        upto.write.parquet(f"{tmp_path}/in/{table}.parquet")
    report = {(r.run_date, r.table_name): r.row_count for r in jobs.validated_warehouse_load(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert len(report) == 50
    versions = {}
    for r in Warehouse(spark, f"{tmp_path}/out/warehouse").dimension("dim_customer").where(c.isin(bad, twice, gone)).collect():
        versions.setdefault(r.customer_id, []).append(r.dtf_end_date)
    assert versions == {bad: [None], twice: [None], gone: [second]}
