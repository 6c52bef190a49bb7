"""Each job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from compare import assert_same_bag, duckdb_rows, spark_rows
from vaultline.plans import jobs
from vaultline.plans.reference_sql import reference_sql

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, name, sql):
    job = getattr(jobs, name)
    assert_same_bag(spark_rows(job(spark, small_dir)), duckdb_rows(small_dir, sql))


# Jobs that read no customer history: they must also hold on the small copy of
# the tables with nulls, repeated rows and repeated keys, where two customer rows
# share an id.
ODD_SAFE = ["check_unique", "check_not_null", "check_accepted_values", "extract_quarantine",
            "scd2_classify", "orphan_accounts", "account_outflow_totals", "late_transfers",
            "extract_csv_roundtrip", "dim_merge_upsert", "scd2_apply",
            "stg_branch", "stg_industry", "stg_security", "stg_card_type", "stg_channel", "stg_service_type",
            "stg_service_name", "stg_service_detail", "stg_type_name_channel", "stg_customer",
            "stg_customer_segment", "stg_currency", "stg_partner",
            "dim_branch", "dim_industry", "dim_customer_segment", "dim_currency", "dim_partner", "dim_security",
            "dim_card_type", "dim_channel", "dim_service_type", "dim_service_name", "dim_service_detail",
            "dim_type_name_channel", "fact_funds_transfer", "fact_security_value",
            "fact_funds_transfer_text_join", "fact_day_rerun", "fact_day_append", "channel_daily_volume",
            "late_day_rerun", "account_statement", "customer_product_summary", "transfer_volume_in_vnd"]


def test_conflicting_customer_rows_stop_the_history(spark, data_root):
    from vaultline.operators.scd2 import DuplicateKeyError

    with pytest.raises(DuplicateKeyError):
        jobs.scd2_initial(spark, f"{data_root}/odd")


def test_adhoc_sql_sees_staging_tables(spark, small_dir):
    got = jobs.warehouse_sql_adhoc(spark, small_dir, "SELECT count(*) AS n FROM stg_branch").first()
    assert got.n == jobs.stg_branch(spark, small_dir, jobs.LAST_DAY).count() > 0


def test_version_changes_add_up_to_the_stored_versions(spark, small_dir):
    rows = jobs.dimension_version_changes(spark, small_dir).collect()
    assert len(rows) == 18 * 3
    by = {(r.table_name, str(r.run_date)): r for r in rows}
    for name in {r.table_name for r in rows}:
        before = 0
        for day in (jobs.FIRST_DAY, jobs.EXAMPLE_DAY, jobs.LAST_DAY):
            row = by[name, day]
            assert row.closed + row.carried == before
            before = row.opened + row.closed + row.carried
            assert before == getattr(jobs, name)(spark, small_dir, day).count()
