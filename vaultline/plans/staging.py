"""Staging: one day's extract cleaned, keyed and fingerprinted.

Every function takes DataFrames (the day's raw rows and the current
versions of the dimensions it looks up) and returns the staged rows. Exact
repeats in an extract count once. ``record_hash`` is the change fingerprint
of the tracked columns (``vaultline.functions.fingerprint``).

Lookups join the *current* version of a dimension on its business key; since
each business key has at most one current version, a left join never
multiplies rows. Join strategies are left to Spark: small code dimensions are
broadcast by the planner when their measured size is under the broadcast
threshold, entity dimensions are sort-merge joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import (
    concat_address,
    decode_label,
    fingerprint,
    mask_sha256,
    padded_code,
    prefixed_code,
    strict_date,
    trim_spaces,
)
from vaultline.operators.keys import number_rows


def _hashed(df: DataFrame, tracked: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumn(
        "record_hash", fingerprint(*tracked, dtypes=[types[c] for c in tracked])
    )


def _current_key(dim: DataFrame, business_key: str, alias: str, *more: str) -> DataFrame:
    """Current versions reduced to their business key (renamed) and extras."""
    return dim.where(F.col("dtf_current_flag") == "Y").select(
        F.col(business_key).alias(alias), *more
    )


# Channel labels: exact code -> label; any other code is unknown.
CHANNEL_LABELS = {
    "MB": "Mobile Banking",
    "IB": "Internet Banking",
    "ATM": "Giao dịch qua ATM",
    "TL": "Giao dịch tại quầy",
    "POS": "Giao dịch thẻ tại quầy thanh toán",
    "VTK": "Vay/ Tiết kiệm",
    "OTHER": "Kênh khác",
}
UNKNOWN_CHANNEL = "Không xác định"

# Feed prefixes of derived codes and the use_for marker of each feed.
FUNDS_PREFIX, CARD_PREFIX = "FT_", "C_"


# -- entity extracts -------------------------------------------------------
def stg_branch(branches: DataFrame) -> DataFrame:
    staged = branches.select(
        F.col("branch_code").alias("branch_id"),
        "branch_name", "description", "parent_branch", "level_code",
    ).distinct()
    return _hashed(staged, ["branch_name", "description", "parent_branch", "level_code"])


def stg_industry(industries: DataFrame) -> DataFrame:
    staged = industries.select("industry_id", "industry_name", "description", "created_at").distinct()
    return _hashed(staged, ["industry_name", "description", "created_at"])


def stg_customer_segment(customers: DataFrame) -> DataFrame:
    """Segment list from the codes the customer extract uses (name: lower case)."""
    staged = (
        customers.where(F.col("segment_code").isNotNull())
        .select("segment_code").distinct()
        .withColumn("segment_name", F.lower("segment_code"))
    )
    return _hashed(staged, ["segment_name"])


def stg_currency(transfers_of_day: DataFrame) -> DataFrame:
    """Currency list from the codes booked in the day's transfers."""
    staged = (
        transfers_of_day.where(F.col("ccy").isNotNull())
        .select(F.col("ccy").alias("currency_code")).distinct()
        .select(
            "currency_code",
            F.lit(None).cast("string").alias("currency_name"),
            F.lit(None).cast("decimal(18,6)").alias("exchange_rate"),
            F.lit(None).cast("date").alias("last_updated"),
        )
    )
    return _hashed(staged, ["currency_name", "exchange_rate", "last_updated"])


def stg_partner(securities: DataFrame) -> DataFrame:
    """Partner list from the codes the securities extract uses."""
    staged = (
        securities.where(F.col("partner_code").isNotNull())
        .select("partner_code").distinct()
        .select(
            "partner_code",
            *[F.lit(None).cast("string").alias(c) for c in ("partner_name", "contact_info", "bank_details")],
        )
    )
    return _hashed(staged, ["partner_name", "contact_info", "bank_details"])


def listed_codes(code_list: DataFrame, key: str) -> DataFrame:
    """One day's rows of a code list that the bank keeps itself, values as given."""
    staged = code_list.where(F.col(key).isNotNull()).distinct()
    return _hashed(staged, [c for c in staged.columns if c != key])


def stg_customer(customers: DataFrame, dim_branch: DataFrame, dim_industry: DataFrame,
                 dim_segment: DataFrame) -> DataFrame:
    src = customers.where(F.col("customer_id").isNotNull()).distinct()
    branch = _current_key(dim_branch, "branch_id", "_b_code", "dim_branch_id")
    industry = _current_key(dim_industry, "industry_id", "_i_code", "dim_industry_id")
    segment = _current_key(dim_segment, "segment_code", "_s_code", "dim_cusseg_id")
    joined = (
        src.join(branch, src["branch_code"] == branch["_b_code"], "left")
        .join(industry, src["industry_code"] == industry["_i_code"], "left")
        .join(segment, src["segment_code"] == segment["_s_code"], "left")
    )
    staged = joined.select(
        "customer_id",
        trim_spaces("name").alias("name"),
        strict_date("date_of_birth").alias("date_of_birth"),
        "phone", "email", "segment_code",
        concat_address("address_street", "address_district", "address_city").alias("address"),
        trim_spaces("gender").alias("gender"),
        "nationality", "industry_code", "branch_code", "id_type", "id_number",
        strict_date("id_issue_date").alias("id_issue_date"),
        F.col("id_issuer").alias("id_issue"),
        "marital_status", "income_level",
        strict_date("customer_open_date").alias("customer_open_date"),
        "dim_branch_id", "dim_industry_id", "dim_cusseg_id",
    )
    return _hashed(staged, [
        "name", "date_of_birth", "segment_code", "dim_cusseg_id", "address", "industry_code",
        "dim_industry_id", "marital_status", "income_level", "branch_code", "dim_branch_id",
    ])


def stg_security(securities: DataFrame, dim_partner: DataFrame) -> DataFrame:
    src = securities.distinct()
    partner = _current_key(dim_partner, "partner_code", "_p_code", "dim_partner_id")
    staged = src.join(partner, src["partner_code"] == partner["_p_code"], "left").select(
        "security_id", "security_type", "partner_code", "dim_partner_id"
    )
    return _hashed(staged, ["security_type", "partner_code", "dim_partner_id"])


def stg_account_deposit(deposits: DataFrame, dim_customer: DataFrame, dim_branch: DataFrame) -> DataFrame:
    src = deposits.distinct()
    customer = _current_key(dim_customer, "customer_id", "_c_id")
    branch = _current_key(dim_branch, "branch_id", "_b_id", "dim_branch_id")
    staged = (
        src.join(customer, src["customer_id"] == customer["_c_id"], "left")
        .join(branch, src["opening_branch"] == branch["_b_id"], "left")
        .select(
            "deposit_id",
            F.col("_c_id").alias("customer_id"),
            "deposit_type", "deposit_term", "maturity_date",
            "dim_branch_id",
            F.col("_b_id").alias("branch_id"),
            F.col("created").alias("created_at"),
            F.col("updated").alias("updated_at"),
        )
    )
    return _hashed(staged, [
        "customer_id", "deposit_type", "deposit_term", "maturity_date", "dim_branch_id",
        "branch_id", "created_at", "updated_at",
    ])


def stg_account_payment(payments: DataFrame, dim_customer: DataFrame, dim_branch: DataFrame) -> DataFrame:
    src = payments.distinct()
    customer = _current_key(dim_customer, "customer_id", "_c_id", F.col("name").alias("_c_name"))
    branch = _current_key(dim_branch, "branch_id", "_b_id")
    staged = (
        src.join(customer, src["customer_id"] == customer["_c_id"], "inner")
        .join(branch, src["opening_branch"] == branch["_b_id"], "left")
        .select(
            "account_payment_id", "customer_id",
            F.upper("_c_name").alias("account_name"),
            "account_status",
            F.col("_b_id").alias("branch_id"),
            "open_date", "updated_at",
        )
    )
    return _hashed(staged, ["customer_id", "account_name", "account_status", "branch_id",
                            "open_date", "updated_at"])


def stg_collateral(collaterals: DataFrame, dim_customer: DataFrame) -> DataFrame:
    src = collaterals.distinct()
    customer = _current_key(dim_customer, "customer_id", "_c_id", "dim_customer_id")
    staged = src.join(customer, src["owner_id"] == customer["_c_id"], "left").select(
        "collateral_id", "owner_id", "collateral_type", "collateral_value", "description",
        "dim_customer_id",
    )
    return _hashed(staged, ["owner_id", "collateral_type", "collateral_value", "description",
                            "dim_customer_id"])


def stg_card(cards: DataFrame, dim_account_payment: DataFrame, dim_card_type: DataFrame,
             dim_branch: DataFrame, cvv_salt: str | None = None) -> DataFrame:
    src = cards.distinct()
    accounts = _current_key(dim_account_payment, "account_payment_id", "_a_id")
    types = _current_key(dim_card_type, "card_description", "_t_desc", F.col("card_type_id").alias("_t_id"))
    branch = _current_key(dim_branch, "branch_id", "_b_id")
    staged = (
        src.join(accounts, src["account_payment_id"] == accounts["_a_id"], "left_semi")
        .join(types, src["card_type"] == types["_t_desc"], "left")
        .join(branch, src["opening_branch"] == branch["_b_id"], "left")
        .select(
            "card_id", "account_payment_id",
            F.col("_t_id").alias("card_type_id"),
            "expiry_date",
            mask_sha256("cvv", cvv_salt).alias("cvv"),
            "card_status",
            F.col("_b_id").alias("opening_branch"),
            "card_create_at",
        )
    )
    return _hashed(staged, ["account_payment_id", "card_type_id", "expiry_date", "cvv",
                            "card_status", "opening_branch", "card_create_at"])


def stg_collateral_right(loans: DataFrame, dim_collateral: DataFrame) -> DataFrame:
    """Collateral rights stood in by the (right_id, collateral_id) pairs the
    loans carry; the right's own attributes are unknown (NULL)."""
    pairs = (
        loans.where(F.col("right_id").isNotNull() & F.col("collateral_id").isNotNull())
        .select("right_id", "collateral_id").distinct()
    )
    unknown = {"right_type": "string", "right_holder": "string", "start_date": "date", "end_date": "date"}
    return listed_collateral_rights(
        pairs.withColumns({name: F.lit(None).cast(kind) for name, kind in unknown.items()}), dim_collateral)


def listed_collateral_rights(rights: DataFrame, dim_collateral: DataFrame) -> DataFrame:
    """Collateral rights with their collateral's current version, NULL if it has none."""
    rights = rights.where(F.col("right_id").isNotNull()).distinct()
    coll = _current_key(dim_collateral, "collateral_id", "_k_id", "dim_coll_id",
                        F.col("description").alias("_k_desc"),
                        F.col("collateral_type").alias("_k_type"))
    staged = rights.join(coll, rights["collateral_id"] == coll["_k_id"], "left").select(
        "right_id", "collateral_id", "dim_coll_id",
        F.col("_k_desc").alias("description"),
        F.col("_k_type").alias("collateral_type"),
        "right_type", "right_holder",
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
    )
    return _hashed(staged, ["collateral_id", "dim_coll_id", "description", "collateral_type",
                            "right_type", "right_holder", "start_date", "end_date"])


def stg_card_type(cards: DataFrame) -> DataFrame:
    """Distinct card types (NULL is one value) coded ``CT0`` + rank."""
    values = cards.select(F.col("card_type").alias("card_description")).distinct()
    ranked = number_rows(values, ["card_description"], "_rank").frame
    staged = ranked.select(prefixed_code("CT0", "_rank").alias("card_type_id"), "card_description")
    return _hashed(staged, ["card_description"])


# -- codes derived from the transaction feeds ------------------------------
def _feed_values(transfers: DataFrame, cards: DataFrame, funds_col: str, card_col: str) -> DataFrame:
    """Distinct non-NULL values of one code per feed, tagged with the feed."""
    ft = transfers.where(F.col(funds_col).isNotNull()).select(
        F.col(funds_col).alias("value"), F.lit(FUNDS_PREFIX).alias("prefix"), F.lit("F").alias("use_for")
    ).distinct()
    ct = cards.where(F.col(card_col).isNotNull()).select(
        F.col(card_col).alias("value"), F.lit(CARD_PREFIX).alias("prefix"), F.lit("C").alias("use_for")
    ).distinct()
    return ft.unionByName(ct)


def stg_channel(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    vals = _feed_values(transfers, cards, "channel", "card_channel")
    staged = vals.select(
        F.concat("prefix", "value").alias("channel_code"),
        decode_label("value", CHANNEL_LABELS, UNKNOWN_CHANNEL).alias("channel_name"),
    )
    return _hashed(staged, ["channel_name"])


def _service_codes(transfers: DataFrame, cards: DataFrame, funds_col: str, card_col: str,
                   code_name: str) -> DataFrame:
    vals = _feed_values(transfers, cards, funds_col, card_col)
    staged = vals.select(
        F.concat("prefix", "value").alias(code_name),
        F.concat("value", F.concat(F.lit("_"), "use_for")).alias("description"),
        "use_for",
    )
    return _hashed(staged, ["description", "use_for"])


def stg_service_type(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    return _service_codes(transfers, cards, "service_type", "card_service_type", "service_type_code")


def stg_service_name(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    return _service_codes(transfers, cards, "service_name", "card_service_name", "service_name_code")


def service_detail_pairs(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct (prefixed service name, detail text) pairs of both feeds."""
    ft = transfers.where(F.col("service_name").isNotNull()).select(
        F.concat(F.lit(FUNDS_PREFIX), "service_name").alias("service_name_code"),
        F.col("service_detail"),
    )
    ct = cards.where(F.col("card_service_name").isNotNull()).select(
        F.concat(F.lit(CARD_PREFIX), "card_service_name").alias("service_name_code"),
        F.col("card_service_detail").alias("service_detail"),
    )
    return ft.unionByName(ct).distinct()


def stg_service_detail(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    pairs = service_detail_pairs(transfers, cards)
    ranked = number_rows(pairs, ["service_name_code", "service_detail"], "_rank").frame
    staged = ranked.select(
        padded_code("SD", "_rank", 2).alias("service_detail_code"),
        "service_name_code", "service_detail",
    )
    return _hashed(staged, ["service_name_code", "service_detail"])


def stg_type_name_channel(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    ft = transfers.select(
        F.col("service_type").alias("service_type_code"),
        F.col("service_name").alias("service_name_code"),
        F.col("channel").alias("service_channel_code"),
    )
    ct = cards.select(
        F.col("card_service_type").alias("service_type_code"),
        F.col("card_service_name").alias("service_name_code"),
        F.col("card_channel").alias("service_channel_code"),
    )
    combos = _hashed(ft.unionByName(ct).distinct(),
                     ["service_type_code", "service_name_code", "service_channel_code"])
    ranked = number_rows(
        combos, ["record_hash", "service_type_code", "service_name_code", "service_channel_code"],
        "tnc_key",
    ).frame
    return ranked.select("tnc_key", "service_type_code", "service_name_code",
                         "service_channel_code", "record_hash")
