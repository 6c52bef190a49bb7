"""The eighteen history dimensions: one type-2 spec each over its staging table.

A column that holds a parent dimension's surrogate key (``dim_branch_id`` in
customers, for example) is tracked like any other, so a new parent version
also versions the child. Dimensions are therefore updated parents first:
code dimensions, then customer and security, then accounts and collateral,
then card and collateral right.
"""

from __future__ import annotations

from dataclasses import dataclass

from vaultline.operators.scd2 import Scd2Spec


@dataclass(frozen=True)
class Dimension:
    name: str
    staging: str
    spec: Scd2Spec
    step: int


def _dim(name, staging, sk, bk, tracked, step, **kw) -> Dimension:
    return Dimension(name, staging, Scd2Spec(sk, bk, tuple(tracked), **kw), step)


DIMENSIONS: list[Dimension] = [
    _dim("dim_branch", "stg_branch", "dim_branch_id", "branch_id",
         ["branch_name", "description", "parent_branch", "level_code"], 1),
    _dim("dim_industry", "stg_industry", "dim_industry_id", "industry_id",
         ["industry_name", "description", "created_at"], 1),
    _dim("dim_customer_segment", "stg_customer_segment", "dim_cusseg_id", "segment_code",
         ["segment_name"], 1),
    _dim("dim_currency", "stg_currency", "dim_currency_id", "currency_code",
         ["currency_name", "exchange_rate", "last_updated"], 1),
    _dim("dim_partner", "stg_partner", "dim_partner_id", "partner_code",
         ["partner_name", "contact_info", "bank_details"], 1),
    _dim("dim_card_type", "stg_card_type", "dim_card_type_id", "card_type_id",
         ["card_description"], 1),
    _dim("dim_channel", "stg_channel", "dim_channel_id", "channel_code", ["channel_name"], 1),
    _dim("dim_service_type", "stg_service_type", "dim_service_type_id", "service_type_code",
         ["description", "use_for"], 1),
    _dim("dim_service_name", "stg_service_name", "dim_service_name_id", "service_name_code",
         ["description", "use_for"], 1),
    _dim("dim_service_detail", "stg_service_detail", "dim_service_detail_id",
         "service_detail_code", ["service_name_code", "service_detail"], 1),
    _dim("dim_type_name_channel", "stg_type_name_channel", "dim_type_name_channel_id", "tnc_key",
         ["service_type_code", "service_name_code", "service_channel_code"], 1),
    _dim("dim_customer", "stg_customer", "dim_customer_id", "customer_id",
         ["name", "date_of_birth", "segment_code", "dim_cusseg_id", "address", "industry_code",
          "dim_industry_id", "marital_status", "income_level", "branch_code", "dim_branch_id"], 2),
    _dim("dim_security", "stg_security", "dim_security_id", "security_id",
         ["security_type", "partner_code", "dim_partner_id"], 2),
    _dim("dim_account_deposit", "stg_account_deposit", "dim_account_deposit_id", "deposit_id",
         ["customer_id", "deposit_type", "deposit_term", "maturity_date", "dim_branch_id",
          "branch_id", "created_at", "updated_at"], 3),
    _dim("dim_account_payment", "stg_account_payment", "dim_account_payment_id",
         "account_payment_id",
         ["customer_id", "account_name", "account_status", "branch_id", "open_date", "updated_at"], 3),
    _dim("dim_collateral", "stg_collateral", "dim_coll_id", "collateral_id",
         ["owner_id", "collateral_type", "collateral_value", "description", "dim_customer_id"], 3),
    _dim("dim_card", "stg_card", "dim_card_id", "card_id",
         ["account_payment_id", "card_type_id", "expiry_date", "cvv", "card_status",
          "opening_branch", "card_create_at"], 4),
    _dim("dim_collateral_right", "stg_collateral_right", "dim_collateral_right_id", "right_id",
         ["collateral_id", "dim_coll_id", "description", "collateral_type", "right_type",
          "right_holder", "start_date", "end_date"], 4),
]

BY_NAME = {d.name: d for d in DIMENSIONS}

# Dimensions whose business key is the key of one extract.
EXTRACT_OF = {
    "dim_branch": "branches", "dim_industry": "industries", "dim_customer": "customers", "dim_security": "securities",
    "dim_account_deposit": "deposit_accounts", "dim_account_payment": "payment_accounts",
    "dim_collateral": "collaterals", "dim_card": "cards",
}
