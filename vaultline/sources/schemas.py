"""Declared schemas of the raw banking extracts.

Every extract is read with one of these schemas, never an inferred one, so
identifiers with leading zeros stay text, 20-digit ids do not overflow and
money keeps two decimals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 2)
RATE = DecimalType(18, 6)
TEXT = StringType()
DATE = DateType()
TS = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EXTRACT_SCHEMAS: dict[str, StructType] = {
    "branches": _schema(
        ("branch_code", TEXT), ("branch_name", TEXT), ("description", TEXT),
        ("parent_branch", TEXT), ("level_code", INT), ("extract_date", DATE),
    ),
    "industries": _schema(
        ("industry_id", TEXT), ("industry_name", TEXT), ("description", TEXT),
        ("created_at", TS), ("extract_date", DATE),
    ),
    "customers": _schema(
        ("customer_id", TEXT), ("name", TEXT), ("date_of_birth", TEXT), ("phone", TEXT),
        ("email", TEXT), ("segment_code", TEXT), ("address_street", TEXT),
        ("address_district", TEXT), ("address_city", TEXT), ("gender", TEXT),
        ("nationality", TEXT), ("industry_code", TEXT), ("id_type", TEXT),
        ("id_number", TEXT), ("id_issue_date", TEXT), ("id_issuer", TEXT),
        ("marital_status", TEXT), ("income_level", MONEY), ("branch_code", TEXT),
        ("customer_open_date", TEXT), ("extract_date", DATE),
    ),
    "payment_accounts": _schema(
        ("account_payment_id", TEXT), ("customer_id", TEXT), ("account_name", TEXT),
        ("account_balance", MONEY), ("account_status", TEXT), ("opening_branch", TEXT),
        ("open_date", DATE), ("updated_at", DATE), ("extract_date", DATE),
    ),
    "deposit_accounts": _schema(
        ("deposit_id", TEXT), ("customer_id", TEXT), ("deposit_type", TEXT),
        ("deposit_term", TEXT), ("balance", MONEY), ("interest_rate", RATE),
        ("maturity_date", DATE), ("opening_branch", TEXT), ("created", DATE),
        ("updated", DATE), ("extract_date", DATE),
    ),
    "cards": _schema(
        ("card_id", TEXT), ("account_payment_id", TEXT), ("card_type", TEXT),
        ("expiry_date", DATE), ("cvv", TEXT), ("card_status", TEXT),
        ("opening_branch", TEXT), ("card_create_at", DATE), ("extract_date", DATE),
    ),
    "collaterals": _schema(
        ("collateral_id", TEXT), ("owner_id", TEXT), ("collateral_type", TEXT),
        ("collateral_value", MONEY), ("description", TEXT), ("extract_date", DATE),
    ),
    "securities": _schema(
        ("security_id", TEXT), ("customer_id", TEXT), ("security_type", TEXT),
        ("partner_code", TEXT), ("purchase_price", MONEY), ("market_value", MONEY),
        ("purchase_date", DATE), ("extract_date", DATE),
    ),
    "loans": _schema(
        ("loan_id", TEXT), ("customer_id", TEXT), ("collateral_id", TEXT),
        ("right_id", TEXT), ("loan_type", TEXT), ("interest_rate", RATE),
        ("loan_term", TEXT), ("disbursement_date", DATE), ("maturity_date", DATE),
        ("disbursement_amount", MONEY), ("outstanding_balance", MONEY),
        ("industry_code", TEXT), ("loan_status", TEXT), ("payment_schedule", TEXT),
        ("penalty_rate", RATE), ("penalty_spread", RATE), ("opening_branch", TEXT),
        ("created_at", TS), ("update_at", TS), ("extract_date", DATE),
    ),
    "payment_dues": _schema(
        ("customer_id", TEXT), ("pd_account_id", TEXT), ("pd_maturity_date", DATE),
        ("pd_num_overdue_day", INT), ("pd_rates_principal", RATE),
        ("pd_rates_interest", RATE), ("penalty_amt_principal", MONEY),
        ("penalty_amt_interest", MONEY), ("tot_penalty", MONEY), ("pd_loan_type", TEXT),
        ("extract_date", DATE),
    ),
    "funds_transfers": _schema(
        ("transaction_id", TEXT), ("ref_id", TEXT), ("service_type", TEXT),
        ("channel", TEXT), ("service_name", TEXT), ("service_detail", TEXT),
        ("amount", MONEY), ("ccy", TEXT), ("fee_amount", MONEY), ("description", TEXT),
        ("booking_date", TS), ("status", TEXT), ("from_account", TEXT),
        ("to_account", TEXT), ("loaded_at", TS),
    ),
    "card_transactions": _schema(
        ("card_transaction_id", BIGINT), ("card_id", TEXT), ("card_service_type", TEXT),
        ("card_channel", TEXT), ("card_service_name", TEXT),
        ("card_service_detail", TEXT), ("amount", MONEY), ("description", TEXT),
        ("transaction_date", TS), ("loaded_at", TS),
    ),
}

# The bank's own code lists, one full list per extract_date. A folder of extracts
# need not hold them.
CODE_LIST_SCHEMAS: dict[str, StructType] = {
    "customer_segments": _schema(("segment_code", TEXT), ("segment_name", TEXT), ("extract_date", DATE)),
    "currencies": _schema(
        ("currency_code", TEXT), ("currency_name", TEXT), ("exchange_rate", RATE),
        ("last_updated", DATE), ("extract_date", DATE),
    ),
    "partners": _schema(
        ("partner_code", TEXT), ("partner_name", TEXT), ("contact_info", TEXT),
        ("bank_details", TEXT), ("extract_date", DATE),
    ),
    "collateral_rights": _schema(
        ("right_id", TEXT), ("collateral_id", TEXT), ("right_type", TEXT), ("right_holder", TEXT),
        ("start_date", TS), ("end_date", TS), ("extract_date", DATE),
    ),
}

# Tables that hold one full snapshot per extract_date.
ENTITY_TABLES = [
    "branches", "industries", "customers", "payment_accounts", "deposit_accounts",
    "cards", "collaterals", "securities", "loans", "payment_dues",
]

# The business key of each entity extract (its first column, except past dues).
ENTITY_KEYS = {
    "branches": "branch_code",
    "industries": "industry_id",
    "customers": "customer_id",
    "payment_accounts": "account_payment_id",
    "deposit_accounts": "deposit_id",
    "cards": "card_id",
    "collaterals": "collateral_id",
    "securities": "security_id",
    "loans": "loan_id",
    "payment_dues": "pd_account_id",
}
