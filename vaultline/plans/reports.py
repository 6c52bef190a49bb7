"""Reports and operational jobs over the extracts and the finished tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import decode_label, fingerprint
from vaultline.operators.merge import earliest_by_key, latest_by_key
from vaultline.operators.keys import number_rows
from vaultline.operators.scd2 import Scd2Spec
from vaultline.plans.facts import account_outflow
from vaultline.session import materialize
from vaultline.plans.staging import CHANNEL_LABELS, UNKNOWN_CHANNEL

MONEY_SUM = "decimal(30,2)"


def account_outflow_totals(transfers: DataFrame) -> DataFrame:
    """Outgoing amount and number of transfers per sending account, whole feed."""
    return account_outflow(transfers).select(
        "from_account", F.col("outflow").cast(MONEY_SUM).alias("outflow"),
        F.col("transfers").cast("long").alias("transfers"))


def channel_daily_volume(fact_rows: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Transfers and amount per (day, channel label) of transfer fact rows."""
    ch = dim_channel.where(F.col("dtf_current_flag") == "Y").select(
        F.col("channel_code").alias("_code"), "channel_name")
    joined = fact_rows.join(ch, F.concat(F.lit("FT_"), fact_rows["channel"]) == ch["_code"], "inner")
    return joined.groupBy("dtf_day_id", "channel_name").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def card_transaction_daily_volume(card_transactions: DataFrame) -> DataFrame:
    """Card transactions and amount per day, channel label and service type.

    Each transaction counts once, with the values of its first arrival; missing
    codes form groups of their own.
    """
    first = earliest_by_key(card_transactions.select(
        "card_transaction_id", "loaded_at", "transaction_date", "card_channel", "card_service_type", "amount"),
        "card_transaction_id", "loaded_at")
    label = F.when(F.col("card_channel").isNotNull(), decode_label("card_channel", CHANNEL_LABELS, UNKNOWN_CHANNEL))
    return first.groupBy(F.to_date("transaction_date").alias("transaction_day"), label.alias("channel_name"),
                         F.col("card_service_type").alias("service_type")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("amount"))


def dimension_version_changes(versions: DataFrame, days: list) -> DataFrame:
    """Versions that each day opened, closed and left as they were.

    ``versions`` holds ``table_name`` and the validity dates of every version;
    each table gets a row for each day, zeros included.
    """
    start, end, day = F.col("dtf_start_date"), F.col("dtf_end_date"), F.col("run_date")
    return (versions.groupBy("table_name", "dtf_start_date", "dtf_end_date").agg(F.count("dtf_start_date").alias("n"))
            .withColumn("run_date", F.explode(F.array(*(F.lit(d) for d in days))))
            .groupBy("table_name", "run_date").agg(
                F.sum(F.when(start == day, F.col("n")).otherwise(0)).alias("opened"),
                F.sum(F.when(end == day, F.col("n")).otherwise(0)).alias("closed"),
                F.sum(F.when((start < day) & ~end.eqNullSafe(day), F.col("n")).otherwise(0)).alias("carried")))


def version_fingerprints(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Every version of a dimension: its keys, the fingerprint of its tracked columns and its validity."""
    types = {f.name: f.dataType for f in dimension.schema.fields}
    return dimension.select(
        F.col(spec.surrogate_key).alias("surrogate_id"), F.col(spec.business_key).cast("string").alias("business_key"),
        fingerprint(*spec.tracked, dtypes=[types[c] for c in spec.tracked]).alias("record_hash"),
        "dtf_start_date", "dtf_end_date", "dtf_current_flag")


def late_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers that arrived after their booking day ended, with the delay in days."""
    rows = transfers.select("transaction_id", "loaded_at", "booking_date").distinct()
    booking_day = F.to_date("booking_date")
    arrival_day = F.to_date("loaded_at")
    return rows.where(arrival_day > booking_day).select(
        "transaction_id", "loaded_at", booking_day.alias("booking_day"),
        F.datediff(arrival_day, booking_day).cast("int").alias("days_late"))


def customer_surrogate_keys(customers_of_day: DataFrame) -> DataFrame:
    """Customers of one day numbered 1..n without gaps in key (byte) order."""
    ids = customers_of_day.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return number_rows(ids, ["customer_id"], "seq").frame.select("customer_id", "seq")


def orphan_accounts(payments: DataFrame, deposits: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts of a day whose customer is not in that day's customer extract."""
    known = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_k")).distinct()
    accounts = payments.select(
        F.lit("payment").alias("account_kind"), F.col("account_payment_id").alias("account_id"),
        "customer_id",
    ).unionByName(deposits.select(
        F.lit("deposit").alias("account_kind"), F.col("deposit_id").alias("account_id"), "customer_id"))
    return accounts.join(known, accounts["customer_id"] == known["_k"], "left_anti").distinct()


def customer_net_balance(deposit_fact: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Per customer: net deposit and payment balances of the day, and their total."""
    zero = F.lit(0).cast("decimal(20,2)")
    rows = deposit_fact.select(
        F.col("dim_customer_id").alias("customer_id"), F.col("balance").alias("_d"), zero.alias("_p")
    ).unionByName(payment_fact.select(
        F.col("dim_customer_id").alias("customer_id"), zero.alias("_d"), F.col("account_balance").alias("_p")))
    sums = rows.groupBy("customer_id").agg(
        F.sum("_d").cast(MONEY_SUM).alias("deposit_balance"),
        F.sum("_p").cast(MONEY_SUM).alias("payment_balance"))
    return sums.withColumn(
        "total_balance", (F.col("deposit_balance") + F.col("payment_balance")).cast("decimal(31,2)"))


def branch_deposit_totals(deposit_fact: DataFrame, dim_account_deposit: DataFrame) -> DataFrame:
    """Deposit accounts and net balance per branch of the account's version."""
    versions = dim_account_deposit.select(
        F.col("dim_account_deposit_id").alias("_v_id"), "branch_id")
    joined = deposit_fact.join(versions, deposit_fact["dim_deposit_id"] == versions["_v_id"], "left")
    return joined.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance").cast(MONEY_SUM).alias("net_balance"))


def overdue_exposure_by_branch(loan_fact: DataFrame) -> DataFrame:
    """Outstanding balance of overdue loans per branch."""
    return (
        loan_fact.where(F.col("loan_status") == "Overdue")
        .groupBy("dim_branch_id", "branch_name")
        .agg(F.count(F.lit(1)).alias("loans"),
             F.sum("outstanding_balance").cast(MONEY_SUM).alias("outstanding"))
    )


def late_day_rerun(spark: SparkSession, fact_rows: DataFrame, table_root: str,
                   first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Store each booking day's transfer fact as a daily run saw it (rows that
    arrived by the end of the day), then rerun the days that received late
    rows by replacing their partitions with the full result.

    Returns one row per rerun day: dtf_day_id, rows_before, rows_after.
    """
    days = fact_rows.where(F.col("dtf_day_id").between(F.lit(first_day), F.lit(last_day)))
    on_time = F.col("loaded_at") < F.date_add(F.col("dtf_day_id"), 1).cast("timestamp_ntz")
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    first_run = days.where(on_time).drop("loaded_at")
    (first_run.write.mode("overwrite").options(**writer_opts)
     .partitionBy("dtf_day_id").parquet(table_root))
    counts = days.groupBy("dtf_day_id").agg(
        F.count(F.when(on_time, 1)).alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
    rerun = materialize(counts.where(F.col("rows_after") != F.col("rows_before")), "rerun-days")
    full = days.join(rerun.select("dtf_day_id"), "dtf_day_id", "left_semi").drop("loaded_at")
    (full.write.mode("overwrite").options(**writer_opts)
     .partitionBy("dtf_day_id").parquet(table_root))
    return rerun.select("dtf_day_id", F.col("rows_before").cast("long"), F.col("rows_after").cast("long"))


def account_statement(transfers: DataFrame) -> DataFrame:
    """Every account's successful transfers in booking order, with a running total per currency.

    Each transfer counts once, with the values of its latest arrival. Entries are
    sorted over the whole cluster by account and time, so a busy account spans many
    partitions; each partition then adds what the account had before it.
    """
    latest = latest_by_key(transfers.select(
        "transaction_id", "loaded_at", "booking_date", "ccy", "amount", "status", "from_account", "to_account"),
        "transaction_id", "loaded_at").where(F.col("status") == "SUCCESS")
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("from_account").alias("account_id"), F.col("to_account").alias("counterparty")),
        F.struct(F.lit(1).alias("side"), F.col("to_account").alias("account_id"), F.col("from_account").alias("counterparty")))
    entries = latest.select(F.upper("ccy").alias("currency_code"), "transaction_id", "booking_date", "amount",
                            F.inline(sides)).where(F.col("account_id").isNotNull())
    signed = F.when(F.col("side") == 0, -F.col("amount")).otherwise(F.col("amount")).cast("decimal(20,2)")
    account, order = ["account_id", "currency_code"], ["booking_date", "transaction_id", "side"]
    spread = materialize(entries.withColumn("amount", signed).repartitionByRange(*account, *order)
                         .withColumn("part", F.spark_partition_id()), "statement")

    # At most one account continues from the partition before, so this has no more rows than there are partitions.
    before = Window.partitionBy(*account).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spread.groupBy(*account, "part").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
               .select(F.col("account_id").alias("_account"), F.col("currency_code").alias("_currency"),
                       F.col("part").alias("_part"), F.sum("n").over(before).alias("n_before"),
                       F.sum("total").over(before).alias("total_before"))
               .where(F.col("n_before").isNotNull()))
    here = Window.partitionBy(*account, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spread.withColumns({"n": F.row_number().over(here), "total": F.sum("amount").over(here)})
            .join(F.broadcast(carried), (F.col("part") == F.col("_part")) & (F.col("account_id") == F.col("_account"))
                  & F.col("currency_code").eqNullSafe(F.col("_currency")), "left")
            .select(*account, (F.col("n") + F.coalesce("n_before", F.lit(0))).cast("long").alias("entry_no"),
                    "transaction_id", "booking_date", F.when(F.col("side") == 0, "D").otherwise("C").alias("direction"),
                    "counterparty", "amount",
                    (F.col("total") + F.coalesce("total_before", F.lit(0))).cast(MONEY_SUM).alias("running_total")))


def customer_product_summary(customers: DataFrame, payments: DataFrame, deposits: DataFrame, cards: DataFrame,
                             loans: DataFrame, securities: DataFrame) -> DataFrame:
    """Number and value of the products that each customer of a day holds.

    All tables are that day's snapshots; repeated rows count once. A card belongs
    to the customer of its payment account. Customers without products have zeros.
    """
    payments = payments.distinct()
    owners = payments.select("account_payment_id", "customer_id")
    kinds = {
        "payment": payments.select("customer_id", F.col("account_balance").alias("value")),
        "deposit": deposits.distinct().select("customer_id", F.col("balance").alias("value")),
        "card": cards.distinct().join(owners, "account_payment_id").select("customer_id", F.lit(0).cast("decimal(20,2)").alias("value")),
        "loan": loans.distinct().select("customer_id", F.col("outstanding_balance").alias("value")),
        "security": securities.distinct().select("customer_id", F.col("market_value").alias("value")),
    }
    products = reduce(DataFrame.unionByName, (rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()))

    def number(kind: str, name: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(name)

    def value(kind: str, name: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("value"))).cast(MONEY_SUM).alias(name)

    held = products.groupBy("customer_id").agg(
        number("payment", "payment_accounts"), value("payment", "payment_balance"),
        number("deposit", "deposits"), value("deposit", "deposit_balance"), number("card", "cards"),
        number("loan", "loans"), value("loan", "loan_outstanding"),
        number("security", "securities"), value("security", "securities_value"))
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return known.join(held, "customer_id", "left").select("customer_id", *(
        F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in held.schema.fields[1:]))


def transfer_volume_in_vnd(transfers: DataFrame, currencies: DataFrame) -> DataFrame:
    """Transfers per booking day, currency and status, with their amount in VND.

    A day's rate is the last one listed up to that day; days before the first list
    take its rate. Without any rate the amount in VND is NULL.
    """
    latest = latest_by_key(transfers.select("transaction_id", "loaded_at", "booking_date", "ccy", "amount", "status"),
                           "transaction_id", "loaded_at").select(
        F.to_date("booking_date").alias("booking_day"), F.upper("ccy").alias("currency_code"), "status", "amount")
    listed = (currencies.where("currency_code is not null and exchange_rate is not null")
              .select(F.col("currency_code").alias("_currency"), "extract_date", "exchange_rate").distinct())
    day, wanted = F.col("booking_day"), latest.select("booking_day", "currency_code").distinct()
    up_to = F.when(F.col("extract_date") <= day, F.col("extract_date"))
    # 17 digits of rate and 20 of amount leave room for every decimal of their product.
    rates = (wanted.join(listed, F.col("currency_code") == F.col("_currency")).groupBy("booking_day", "currency_code")
             .agg(F.coalesce(F.max_by("exchange_rate", up_to), F.min_by("exchange_rate", "extract_date"))
                  .cast("decimal(17,6)").alias("rate")))
    return (latest.join(rates, ["booking_day", "currency_code"], "left")
            .groupBy("booking_day", "currency_code", "status").agg(
                F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast(MONEY_SUM).alias("amount"),
                F.sum(F.round(F.col("amount") * F.col("rate"), 2)).cast("decimal(38,2)").alias("amount_vnd")))


# An analyst question answered by plain SQL over the finished tables: net
# payment balance per customer segment and day.
ADHOC_SEGMENT_BALANCE_SQL = """
SELECT c.segment_code,
       f.dtf_day_id,
       COUNT(*)                AS accounts,
       SUM(f.account_balance)  AS account_balance
FROM fact_payment_balance f
JOIN dim_customer c
  ON c.customer_id = f.dim_customer_id AND c.dtf_current_flag = 'Y'
GROUP BY c.segment_code, f.dtf_day_id
"""


def warehouse_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, **args) -> DataFrame:
    """Run analyst SQL with the given finished tables registered as views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def partition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that compares two states of a table as bags of whole rows: ``rows_before``,
    ``rows_after``, and how many rows only one of them holds (``rows_added``, ``rows_removed``)."""
    sides = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return sides.groupBy(*before.columns).agg(
        F.count(F.when(F.col("_side") < 0, 1)).alias("old"), F.count(F.when(F.col("_side") > 0, 1)).alias("new")).agg(
        total("old").alias("rows_before"), total("new").alias("rows_after"),
        total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"),
        total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"))


def customer_transfer_volume(transfers: DataFrame, dim_account_payment: DataFrame, dim_account_deposit: DataFrame,
                             dim_customer: DataFrame, first_day: dt.date) -> DataFrame:
    """Daily successful transfers by the sender's branch and segment as they were on the booking day.

    Each transaction counts once, as it last arrived. Days before ``first_day``, the first
    in the history, use its versions. Transfers are added up per account and day before
    any lookup, so a busy account costs no more than others.
    """
    latest = latest_by_key(transfers.select("transaction_id", "loaded_at", "booking_date", "status", "ccy", "amount", "from_account"),
                           "transaction_id", "loaded_at").where(F.col("status") == "SUCCESS")
    daily = (latest.groupBy(F.to_date("booking_date").alias("booking_day"), "from_account", F.upper("ccy").alias("currency_code"))
             .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount"))
             .withColumn("_day", F.greatest("booking_day", F.lit(first_day))))

    def as_booked(rows: DataFrame, column: str, versions: DataFrame, key: str, **values: str) -> DataFrame:
        """``rows`` with columns of the version of ``column`` that was valid on the day."""
        valid = versions.select(F.col(key).alias("_key"), F.col("dtf_start_date").alias("_from"), F.col("dtf_end_date").alias("_to"),
                                *(F.col(c).alias(name) for name, c in values.items()))
        return rows.join(valid, (rows[column] == valid["_key"]) & (rows["_day"] >= valid["_from"])
                         & (valid["_to"].isNull() | (rows["_day"] < valid["_to"])), "left").drop("_from", "_to")

    sent = as_booked(daily, "from_account", dim_account_payment, "account_payment_id", _payer="customer_id")
    sent = sent.withColumnRenamed("_key", "_paid_from")
    sent = as_booked(sent, "from_account", dim_account_deposit, "deposit_id", _saver="customer_id").drop("_key")
    sent = sent.withColumn("_sender", F.when(F.col("_paid_from").isNotNull(), F.col("_payer")).otherwise(F.col("_saver")))
    sent = as_booked(sent, "_sender", dim_customer, "customer_id", branch_code="branch_code", segment_code="segment_code")
    return sent.groupBy("booking_day", "branch_code", "segment_code", "currency_code").agg(
        F.sum("transfers").alias("transfers"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
