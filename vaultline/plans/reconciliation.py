"""Accounting for every source row of the daily facts: loaded, or left out and why.

The facts join their source with current dimension rows, which drops rows without a
word. Here the same lookups only mark the rows; each row then gets the first outcome
that applies, so the outcomes of a day add up to its source rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.plans.daily import DailyLoad
from vaultline.sources.extracts import on_day

LOADED = "loaded"


def _marked(rows: DataFrame, column: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``: whether ``column`` is among ``keys`` (one column, any repeats)."""
    known = keys.select(F.col(keys.columns[0]).alias("_key")).distinct().withColumn("_known", F.lit(True))
    return (rows.join(known, rows[column] == known["_key"], "left")
            .withColumn(name, F.col("_known").isNotNull()).drop("_key", "_known"))


def _outcomes(fact: str, rows: DataFrame, columns: list[str], *reasons: tuple[str, Column]) -> DataFrame:
    """``table_name``, ``outcome``, ``row`` and ``copies``.

    ``reasons`` are tested in order. ``row`` holds the source row as JSON where it was left
    out. Loaded rows have none, so they are added up before they are moved.
    """
    outcome = reduce(lambda rest, reason: F.when(reason[1], reason[0]).otherwise(rest), reversed(reasons), F.lit(LOADED))
    tagged = rows.select(outcome.alias("outcome"), F.to_json(F.struct(*columns)).alias("row"),
                         F.col("_copies") if "_copies" in rows.columns else F.lit(1).alias("_copies"))
    counted = tagged.select("row", F.explode(F.array(
        F.struct("outcome", F.lit(1).alias("copies")),
        F.struct(F.lit("repeated_row").alias("outcome"), (F.col("_copies") - 1).cast("int").alias("copies")))).alias("x"))
    return (counted.where("x.copies > 0")
            .groupBy(F.lit(fact).alias("table_name"), F.col("x.outcome").alias("outcome"),
                     F.when(F.col("x.outcome") != LOADED, F.col("row")).alias("row"))
            .agg(F.sum("x.copies").alias("copies")))


def source_outcomes(load: DailyLoad) -> DataFrame:
    """What became of each source row of the seven facts on the day of ``load``,
    with dimensions as they stood after it."""
    inputs, day = load.inputs, load.day
    current = lambda name, key: load.dim(name).where(F.col("dtf_current_flag") == "Y").select(key)
    # Exact copies are folded into one row with their number, before any lookup.
    folded = lambda table: (lambda rows: rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")))(inputs.snapshot(table))
    customers = load.dim("dim_customer").select("customer_id")

    def feed(fact: str, rows: DataFrame, prefix: str, *reasons: tuple[str, Column]) -> DataFrame:
        codes = [F.col(f"{prefix}{name}").isNull() for name in ("service_type", "service_name", "channel", "service_detail")]
        columns = [c for c in rows.columns if not c.startswith("_")]
        return _outcomes(fact, rows, columns, ("missing_code", reduce(Column.__or__, codes)), *reasons)

    def balance(fact: str, table: str, dimension: str, key: str) -> DataFrame:
        rows = folded(table)
        marked = _marked(_marked(rows, "customer_id", customers, "_customer"), key, current(dimension, key), "_current")
        return _outcomes(fact, marked, rows.columns[:-1], ("unknown_customer", ~F.col("_customer")), ("no_current_version", ~F.col("_current")))

    transfers = inputs.arrived(inputs.transfers).where(on_day(F.col("booking_date"), day))
    cards = inputs.arrived(inputs.card_transactions).where(on_day(F.col("transaction_date"), day))
    loans, securities, dues = folded("loans"), folded("securities"), folded("payment_dues")
    status = (load.wh.read_day("fact_loan_and_deposit", day).groupBy(F.col("loan_id").alias("_loan"))
              .agg(F.max((F.coalesce("loan_status", F.lit("")) == "Overdue").cast("int")).alias("_overdue")))
    return reduce(DataFrame.unionByName, (
        feed("fact_funds_transfer", transfers, ""),
        feed("fact_card_transaction", _marked(cards, "card_id", current("dim_card", "card_id"), "_card"), "card_",
             ("unknown_card", ~F.col("_card"))),
        balance("fact_deposit_balance", "deposit_accounts", "dim_account_deposit", "deposit_id"),
        balance("fact_payment_balance", "payment_accounts", "dim_account_payment", "account_payment_id"),
        _outcomes("fact_loan_and_deposit", loans, loans.columns[:-1]),
        _outcomes("fact_security_value", _marked(securities, "security_id", current("dim_security", "security_id"), "_current"),
                  securities.columns[:-1], ("no_current_version", ~F.col("_current"))),
        _outcomes("fact_pd_payment_due", dues.join(status, dues["pd_account_id"] == status["_loan"], "left"), dues.columns[:-1],
                  ("unknown_loan", F.col("_loan").isNull()), ("not_overdue", F.col("_overdue") == 0)),
    ))


def reconcile(load: DailyLoad, side_root: str) -> DataFrame:
    """Store the rows left out of the day's facts under ``side_root`` and count all outcomes:
    ``run_date``, ``table_name``, ``outcome`` and ``rows``."""
    path = f"{side_root.rstrip('/')}/run_date={load.day}"
    source_outcomes(load).write.parquet(path)
    return (load.spark.read.schema("table_name string, outcome string, row string, copies long").parquet(path)
            .groupBy(F.lit(load.day).alias("run_date"), "table_name", "outcome").agg(F.sum("copies").alias("rows")))
