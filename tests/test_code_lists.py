"""The bank's own code lists in the history dimensions, on small extracts built here."""

from __future__ import annotations

import datetime as dt

from vaultline.plans import jobs
from vaultline.sources.extracts import read_extract
from vaultline.sources.schemas import CODE_LIST_SCHEMAS, EXTRACT_SCHEMAS

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def write_extract(spark, folder, table, rows):
    """Rows give some columns by name; the others are NULL."""
    schema = (EXTRACT_SCHEMAS | CODE_LIST_SCHEMAS)[table]
    full = [tuple(row.get(name) for name in schema.fieldNames()) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")


def test_renamed_segment_versions_customer_collateral_and_right(spark, tmp_path):
    days = (D1, D2)
    each = lambda **row: [dict(row, extract_date=day) for day in days]
    write_extract(spark, tmp_path, "branches", each(branch_code="B", branch_name="b"))
    write_extract(spark, tmp_path, "industries", each(industry_id="I", industry_name="i"))
    write_extract(spark, tmp_path, "customers", each(customer_id="1", segment_code="S") + each(customer_id="2", segment_code="T"))
    write_extract(spark, tmp_path, "collaterals", each(collateral_id="K1", owner_id="1") + each(collateral_id="K2", owner_id="2"))
    write_extract(spark, tmp_path, "customer_segments", [
        dict(segment_code="S", segment_name="old", extract_date=D1), dict(segment_code="S", segment_name="new", extract_date=D2),
        *each(segment_code="T", segment_name="t")])
    write_extract(spark, tmp_path, "currencies", each(currency_code="USD", currency_name="Dollar") * 2)
    write_extract(spark, tmp_path, "partners", each(partner_code=None) + each(partner_code="P", partner_name="p"))
    write_extract(spark, tmp_path, "collateral_rights", [
        *each(right_id="R1", collateral_id="K1", start_date=dt.datetime(2025, 5, 1)), *each(right_id="R2", collateral_id="K2"),
        *each(right_id="R3", collateral_id="gone"), *each(right_id="R4")])

    got = {(r.table_name, r.surrogate_id): (r.business_key, r.dtf_start_date, r.dtf_end_date)
           for r in jobs.code_list_load(spark, str(tmp_path)).collect()}
    assert got == {
        ("dim_customer_segment", 1): ("S", D1, D2), ("dim_customer_segment", 2): ("T", D1, None),
        ("dim_customer_segment", 3): ("S", D2, None),
        ("dim_currency", 1): ("USD", D1, None), ("dim_partner", 1): ("P", D1, None),
        ("dim_collateral_right", 1): ("R1", D1, D2), ("dim_collateral_right", 2): ("R2", D1, None),
        ("dim_collateral_right", 3): ("R3", D1, None), ("dim_collateral_right", 4): ("R4", D1, None),
        ("dim_collateral_right", 5): ("R1", D2, None)}


def test_every_listed_code_of_the_last_day_is_current(spark, small_dir):
    versions = jobs.code_list_load(spark, small_dir).where("dtf_current_flag = 'Y'").collect()
    for table, name, key in (("customer_segments", "dim_customer_segment", "segment_code"), ("currencies", "dim_currency", "currency_code"),
                             ("partners", "dim_partner", "partner_code"), ("collateral_rights", "dim_collateral_right", "right_id")):
        listed = read_extract(spark, small_dir, table).where(f"extract_date = DATE '{jobs.LAST_DAY}'").select(key).distinct().collect()
        assert sorted(r.business_key for r in versions if r.table_name == name) == sorted(r[0] for r in listed)
