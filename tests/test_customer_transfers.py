"""Transfers by the sender's branch and segment on the booking day, on rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vaultline.operators.merge import latest_by_key
from vaultline.plans import jobs, reports
from vaultline.sources.extracts import read_extract


def test_transfers_count_where_the_sender_was_on_the_day(spark):
    d = lambda day: dt.date(2026, 3, day)
    versions = "key string, value string, dtf_start_date date, dtf_end_date date"
    payments = spark.createDataFrame([("P", "1", d(2), None), ("B", "2", d(3), None)], versions).toDF(
        "account_payment_id", "customer_id", "dtf_start_date", "dtf_end_date")
    deposits = spark.createDataFrame([("S", "2", d(2), d(4)), ("B", "1", d(2), None)], versions).toDF(
        "deposit_id", "customer_id", "dtf_start_date", "dtf_end_date")
    customers = spark.createDataFrame(
        [("1", "old", "RET", d(2), d(3)), ("1", "new", "RET", d(3), None), ("2", "x", None, d(2), None)],
        "customer_id string, branch_code string, segment_code string, dtf_start_date date, dtf_end_date date")
    at = lambda day, hour=1: dt.datetime(2026, 3, day, hour)
    feed = [("a", at(1), at(1), "SUCCESS", "vnd", "P"), ("b", at(2), at(2), "SUCCESS", "VND", "P"), ("b", at(3), at(2), "FAILED", "VND", "P"),
            ("c", at(3), at(3), "SUCCESS", "VND", "P"), ("c", at(4), at(3), "SUCCESS", "VND", "P"), ("d", at(3), at(3), "SUCCESS", None, "S"),
            ("e", at(4), at(4), "SUCCESS", None, "S"), ("f", at(4), at(4), "SUCCESS", None, None), ("g", at(4), at(4), "success", None, "P"),
            ("h", at(2), at(2), "SUCCESS", "USD", "B"), ("i", at(3), at(3), "SUCCESS", "USD", "B")]
    transfers = spark.createDataFrame([(*row, Decimal(5)) for row in feed],
                                      "transaction_id string, loaded_at timestamp_ntz, booking_date timestamp_ntz, status string, "
                                      "ccy string, from_account string, amount decimal(20,2)")
    got = {tuple(r) for r in reports.customer_transfer_volume(transfers, payments, deposits, customers, d(2)).collect()}
    one = lambda day, branch, segment, ccy, n=1: (d(day), branch, segment, ccy, n, Decimal(5 * n))
    assert got == {one(1, "old", "RET", "VND"), one(3, "new", "RET", "VND"), one(3, "x", None, None), one(4, None, None, None, 2),
                   one(2, "old", "RET", "USD"), one(3, "x", None, "USD")}


def test_no_transfer_is_lost(spark, small_dir):
    total = jobs.customer_transfer_volume_as_booked(spark, small_dir).selectExpr("sum(transfers)", "sum(amount)").first()
    latest = latest_by_key(read_extract(spark, small_dir, "funds_transfers"), "transaction_id", "loaded_at")
    assert total == latest.where("status = 'SUCCESS'").selectExpr("count(*)", "sum(amount)").first()
