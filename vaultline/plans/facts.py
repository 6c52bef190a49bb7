"""The seven daily facts.

Each takes the run date and emits it first as ``dtf_day_id``. Dimension
lookups use current versions; every join has an equality key. Facts are
filtered to the day before any join, so the day filter reaches the Parquet
scan as a pushed range on the timestamp column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import net_balance, spread_key
from vaultline.plans.staging import CARD_PREFIX, FUNDS_PREFIX
from vaultline.sources.extracts import on_day

FUNDS_TRANSFER_COLUMNS = [
    "transaction_id", "ref_id", "service_type", "channel", "service_name", "service_detail",
    "amount", "ccy", "fee_amount", "description", "booking_date", "status", "from_account",
    "to_account",
]


def _current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("dtf_current_flag") == "Y")


def _codes(dim: DataFrame, code: str) -> DataFrame:
    return _current(dim).select(F.col(code).alias("_code"))


def qualifying_transfers(transfers: DataFrame, dim_service_type: DataFrame,
                         dim_service_name: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Transfers whose type, name and channel codes are all present and
    resolve to current dimension rows (detail is matched by the caller)."""
    ft = transfers.where(
        F.col("service_type").isNotNull() & F.col("service_name").isNotNull()
        & F.col("channel").isNotNull() & F.col("service_detail").isNotNull()
    )
    for dim, col, code in (
        (dim_service_type, "service_type", "service_type_code"),
        (dim_service_name, "service_name", "service_name_code"),
        (dim_channel, "channel", "channel_code"),
    ):
        codes = _codes(dim, code)
        ft = ft.join(codes, F.concat(F.lit(FUNDS_PREFIX), ft[col]) == codes["_code"], "left_semi")
    return ft


def fact_funds_transfer(transfers: DataFrame, run_date: dt.date, dim_service_type: DataFrame,
                        dim_service_name: DataFrame, dim_channel: DataFrame,
                        dim_service_detail: DataFrame, detail_text_only: bool = False) -> DataFrame:
    """Transfers booked on ``run_date`` whose service and channel codes resolve.

    The service detail is matched on (prefixed service name, detail text).
    ``detail_text_only=True`` matches the detail text alone, so a text shared
    by k service names repeats the transfer k times.
    """
    ft = qualifying_transfers(transfers.where(on_day(F.col("booking_date"), run_date)),
                              dim_service_type, dim_service_name, dim_channel)
    det = _current(dim_service_detail).select(
        F.col("service_name_code").alias("_d_name"), F.col("service_detail").alias("_d_text"))
    if detail_text_only:
        ft = ft.join(det, ft["service_detail"] == det["_d_text"], "inner")
    else:
        ft = ft.join(
            det,
            (F.concat(F.lit(FUNDS_PREFIX), ft["service_name"]) == det["_d_name"])
            & (ft["service_detail"] == det["_d_text"]),
            "left_semi",
        )
    return ft.select(F.lit(run_date).alias("dtf_day_id"), *FUNDS_TRANSFER_COLUMNS)


def fact_card_transaction(card_transactions: DataFrame, run_date: dt.date,
                          dim_service_type: DataFrame, dim_service_name: DataFrame,
                          dim_channel: DataFrame, dim_service_detail: DataFrame,
                          dim_card: DataFrame, detail_text_only: bool = False) -> DataFrame:
    """Card transactions of ``run_date`` on current cards, with the service
    detail code of their (service name, detail) pair."""
    ct = card_transactions.where(
        on_day(F.col("transaction_date"), run_date)
        & F.col("card_service_type").isNotNull() & F.col("card_service_name").isNotNull()
        & F.col("card_channel").isNotNull() & F.col("card_service_detail").isNotNull()
    )
    for dim, col, code in (
        (dim_service_type, "card_service_type", "service_type_code"),
        (dim_service_name, "card_service_name", "service_name_code"),
        (dim_channel, "card_channel", "channel_code"),
    ):
        codes = _codes(dim, code)
        ct = ct.join(codes, F.concat(F.lit(CARD_PREFIX), ct[col]) == codes["_code"], "left_semi")
    cards = _codes(dim_card, "card_id")
    ct = ct.join(cards, ct["card_id"] == cards["_code"], "left_semi")
    det = _current(dim_service_detail).select(
        F.col("service_detail_code").alias("_d_code"),
        F.col("service_name_code").alias("_d_name"),
        F.col("service_detail").alias("_d_text"),
    )
    cond = ct["card_service_detail"] == det["_d_text"]
    if not detail_text_only:
        cond = cond & (F.concat(F.lit(CARD_PREFIX), ct["card_service_name"]) == det["_d_name"])
    ct = ct.join(det, cond, "inner")
    return ct.select(
        F.lit(run_date).alias("dtf_day_id"), "card_transaction_id", "card_id", "card_service_type",
        "card_channel", "card_service_name", F.col("_d_code").alias("service_detail_id"), "amount",
        "description", "transaction_date",
    )


def account_outflow(transfers: DataFrame, *by: str) -> DataFrame:
    """Sum and count of outgoing transfers per sending account (and ``by``), over
    the whole feed. Partial aggregation before the shuffle keeps a hot account
    (a tenth of all rows) as cheap as any other."""
    return (
        transfers.where(F.col("from_account").isNotNull())
        .groupBy(*by, "from_account")
        .agg(F.sum("amount").alias("outflow"), F.count(F.lit(1)).alias("transfers"))
    )


def add_outflow(arrived: DataFrame, arrived_by: dt.date | None = None) -> DataFrame:
    """Totals per account from totals per day of arrival, up to ``arrived_by`` if given."""
    if arrived_by:
        arrived = arrived.where(F.col("arrived") <= F.lit(arrived_by))
    return arrived.groupBy("from_account").agg(
        F.sum("outflow").cast("decimal(30,2)").alias("outflow"), F.sum("transfers").alias("transfers"))


def fact_deposit_balance(deposits: DataFrame, run_date: dt.date, dim_account_deposit: DataFrame,
                         dim_customer: DataFrame, outflow: DataFrame,
                         all_customer_versions: bool = False) -> DataFrame:
    """Each current deposit account of a known customer, its balance reduced
    by all its outgoing transfers. ``all_customer_versions=True`` joins every
    customer version instead of testing existence, repeating the account."""
    src = deposits.distinct()
    acct = _current(dim_account_deposit).select(
        F.col("deposit_id").alias("_a_id"), F.col("dim_account_deposit_id").alias("dim_deposit_id"))
    cust = dim_customer.select(F.col("customer_id").alias("_c_id"))
    out = outflow.select(F.col("from_account").alias("_o_acct"), "outflow")
    joined = src.join(acct, src["deposit_id"] == acct["_a_id"], "inner")
    if all_customer_versions:
        joined = joined.join(cust, joined["customer_id"] == cust["_c_id"], "inner")
    else:
        joined = joined.join(cust.distinct(), joined["customer_id"] == cust["_c_id"], "left_semi")
    joined = joined.join(out, joined["deposit_id"] == out["_o_acct"], "left")
    return joined.select(
        F.lit(run_date).alias("dtf_day_id"), "dim_deposit_id",
        net_balance("balance", "outflow").alias("balance"), "interest_rate",
        F.col("customer_id").alias("dim_customer_id"), F.col("updated").alias("dim_updated"),
    )


def fact_payment_balance(payments: DataFrame, run_date: dt.date, dim_account_payment: DataFrame,
                         dim_customer: DataFrame, outflow: DataFrame) -> DataFrame:
    """Each current payment account of a known customer, its balance reduced
    by all its outgoing transfers. The id columns hold business keys."""
    src = payments.distinct()
    acct = _codes(dim_account_payment, "account_payment_id")
    cust = dim_customer.select(F.col("customer_id").alias("_c_id")).distinct()
    out = outflow.select(F.col("from_account").alias("_o_acct"), "outflow")
    joined = (
        src.join(acct, src["account_payment_id"] == acct["_code"], "left_semi")
        .join(cust, src["customer_id"] == cust["_c_id"], "left_semi")
        .join(out, src["account_payment_id"] == out["_o_acct"], "left")
    )
    return joined.select(
        F.lit(run_date).alias("dtf_day_id"),
        net_balance("account_balance", "outflow").alias("account_balance"),
        F.col("account_payment_id").alias("dim_account_payment_id"),
        F.col("customer_id").alias("dim_customer_id"),
        F.col("updated_at").alias("dim_updated"),
    )


def fact_loan_and_deposit(loans: DataFrame, run_date: dt.date, dim_customer: DataFrame,
                          dim_collateral: DataFrame, dim_collateral_right: DataFrame,
                          dim_industry: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Every loan of the day, enriched from five current dimensions; no loan is dropped."""
    src = loans.distinct()
    cust = _current(dim_customer).select(F.col("customer_id").alias("_c_id"), "dim_customer_id")
    coll = _current(dim_collateral).select(
        F.col("collateral_id").alias("_k_id"), F.col("collateral_type").alias("coll_type"),
        F.col("description").alias("coll_description"))
    right = _current(dim_collateral_right).select(
        F.col("right_id").alias("_r_id"), F.col("dim_collateral_right_id").alias("dim_right_id"))
    ind = _current(dim_industry).select(F.col("industry_id").alias("_i_id"), "dim_industry_id")
    br = _current(dim_branch).select(F.col("branch_id").alias("_b_id"), "dim_branch_id", "branch_name")
    joined = (
        src.join(cust, src["customer_id"] == cust["_c_id"], "left")
        .join(coll, spread_key(src["collateral_id"], src["loan_id"]) == coll["_k_id"], "left")
        .join(right, spread_key(src["right_id"], src["loan_id"]) == right["_r_id"], "left")
        .join(ind, src["industry_code"] == ind["_i_id"], "left")
        .join(br, src["opening_branch"] == br["_b_id"], "left")
    )
    return joined.select(
        F.lit(run_date).alias("dtf_day_id"), "loan_id", "dim_customer_id", "collateral_id",
        "coll_type", "coll_description", "dim_right_id", "loan_type", "interest_rate", "loan_term",
        "disbursement_date", "maturity_date", "disbursement_amount", "outstanding_balance",
        "industry_code", "dim_industry_id", "loan_status", "payment_schedule", "penalty_rate",
        "penalty_spread", "dim_branch_id", "branch_name", "created_at", "update_at",
    )


def fact_pd_payment_due(payment_dues: DataFrame, run_date: dt.date, loan_fact_of_day: DataFrame) -> DataFrame:
    """Past-due rows whose loan is 'Overdue' in the same day's stored loan fact."""
    src = payment_dues.distinct()
    loans = loan_fact_of_day.where(F.col("loan_status") == "Overdue").select(
        F.col("loan_id").alias("_l_id"), F.col("maturity_date").alias("_l_maturity"),
        F.col("penalty_rate").alias("_l_rate"), F.col("penalty_spread").alias("_l_spread"))
    joined = src.join(loans, src["pd_account_id"] == loans["_l_id"], "inner")
    return joined.select(
        F.lit(run_date).alias("dtf_day_id"), F.col("customer_id").alias("pd_customer_id"),
        "pd_account_id", F.col("_l_maturity").alias("pd_maturity_date"), "pd_num_overdue_day",
        F.col("_l_rate").alias("pd_rates_principle"), F.col("_l_spread").alias("pd_rates_interest"),
        "penalty_amt_principal", "penalty_amt_interest", "tot_penalty", "pd_loan_type",
    )


def fact_security_value(securities: DataFrame, run_date: dt.date, dim_security: DataFrame) -> DataFrame:
    """Purchase price and market value per holding with a current version."""
    src = securities.where(F.col("security_id").isNotNull()).distinct()
    sec = _current(dim_security).select(F.col("security_id").alias("_s_id"), "dim_security_id")
    joined = src.join(sec, src["security_id"] == sec["_s_id"], "inner")
    return joined.select(
        F.lit(run_date).alias("dtf_day_id"), "dim_security_id", "purchase_price", "market_value",
        "purchase_date",
    )


def transfers_by_booking_day(transfers: DataFrame, dim_service_type: DataFrame,
                             dim_service_name: DataFrame, dim_channel: DataFrame,
                             dim_service_detail: DataFrame) -> DataFrame:
    """The transfer fact rows of every booking day at once: each qualifying
    transfer stamped with ``dtf_day_id`` = the date of its booking. Used by
    multi-day reports and reruns instead of one plan per day."""
    ft = qualifying_transfers(transfers, dim_service_type, dim_service_name, dim_channel)
    det = _current(dim_service_detail).select(
        F.col("service_name_code").alias("_d_name"), F.col("service_detail").alias("_d_text"))
    ft = ft.join(
        det,
        (F.concat(F.lit(FUNDS_PREFIX), ft["service_name"]) == det["_d_name"])
        & (ft["service_detail"] == det["_d_text"]),
        "left_semi",
    )
    return ft.select(F.to_date("booking_date").alias("dtf_day_id"), *FUNDS_TRANSFER_COLUMNS,
                     "loaded_at")
