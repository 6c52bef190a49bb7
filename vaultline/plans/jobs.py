"""Entry points: every job as a function of (spark, data_dir).

``data_dir`` is the folder holding the raw extracts as ``<table>.parquet``.
Jobs that read finished warehouse tables build (or reuse) a stored
warehouse for that folder under the shared work root: the daily load is run
for every extract day not yet committed, so the first such job does the
work and later ones read the committed tables. Jobs that demonstrate a
load, a rerun or a table history write into a fresh folder of their own.

Business-day parameters default to an example day of the packaged extracts;
pass another date to run the same job for it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.operators import quality
from vaultline.operators.scd2 import Scd2Spec, classify_snapshots, initial_load, valid_on
from vaultline.plans import facts, reports, staging
from vaultline.plans.daily import (
    FACTS, PARENTS, DailyLoad, apply_snapshot_day, backfill, catch_up, rerun_day, with_parents,
)
from vaultline.plans.dimensions import BY_NAME, DIMENSIONS
from vaultline.plans.reconciliation import reconcile
from vaultline.session import file_signature, fresh_folder, materialize, work_root
from vaultline.sources.csv_extracts import read_csv_extract, write_csv_extract
from vaultline.sources.extracts import (
    as_date, extract_days, extract_path, read_extract, read_snapshot,
)
from vaultline.sources.keyed import KeyedTable
from vaultline.sources.schemas import CODE_LIST_SCHEMAS, ENTITY_KEYS, ENTITY_TABLES, EXTRACT_SCHEMAS
from vaultline.sources.tables import HistoryTable, write_partition
from vaultline.sources.warehouse import Warehouse

EXAMPLE_DAY = "2026-03-03"
FIRST_DAY = "2026-03-02"
LAST_DAY = "2026-03-04"
FEED_START = "2026-02-23"

# Columns of an extract that hold dates as text.
TEXT_DATES = {"customers": ("date_of_birth", "id_issue_date", "customer_open_date")}

# Bumped whenever the stored layout changes, so old folders are not reused.
LAYOUT_VERSION = "v3"

_STORED: dict[tuple[str, str], Warehouse] = {}


def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The stored warehouse of an extract folder, with what is in it so far."""
    sig = file_signature(spark, [extract_path(data_dir, t) for t in EXTRACT_SCHEMAS])
    root = f"{work_root(spark)}/warehouse-{LAYOUT_VERSION}-{sig}"
    return _STORED.setdefault((spark.sparkContext.applicationId, root), Warehouse(spark, root))


def stored_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """The warehouse built from ``data_dir``, with every extract day applied to
    ``tables`` (default: all) and to what they are built from. Other tables are
    left as they are, so their input cannot hold up a job that does not read it."""
    data_dir = data_dir.rstrip("/")
    wh = _warehouse(spark, data_dir)
    needed = with_parents(tables or [*(d.name for d in DIMENSIONS), *FACTS, "check_suite"])
    for day in extract_days(spark, data_dir):
        if not all(wh.has(name, day) for name in needed):
            DailyLoad(wh, data_dir, day).run(only=needed)
    return wh


def _staged(name: str):
    parents = PARENTS.get(next(d.name for d in DIMENSIONS if d.staging == name), ())

    def job(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
        if parents:
            stored_warehouse(spark, data_dir, *parents)
        wh, day = _warehouse(spark, data_dir.rstrip("/")), as_date(day)
        if not wh.has(name, day):
            wh.begin()
            load = DailyLoad(wh, data_dir, day)
            load.apply(only=with_parents(parents))
            load.stage(name)
            wh.commit(day)
        return wh.read_day(name, day)
    job.__name__ = name
    job.__doc__ = f"The staged ``{name}`` rows of one extract day."
    return job


def _dimension(name: str):
    def job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
        return stored_warehouse(spark, data_dir, name).dimension(name, as_date(as_of) if as_of else None)
    job.__name__ = name
    job.__doc__ = f"All versions of ``{name}`` after the last (or the given) extract day."
    return job


def _fact(name: str):
    def job(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
        return stored_warehouse(spark, data_dir, name).read_day(name, as_date(run_date))
    job.__name__ = name
    job.__doc__ = f"The stored ``{name}`` rows of one run date."
    return job


# -- staging tables -------------------------------------------------------------
stg_branch = _staged("stg_branch")
stg_industry = _staged("stg_industry")
stg_customer_segment = _staged("stg_customer_segment")
stg_currency = _staged("stg_currency")
stg_partner = _staged("stg_partner")
stg_customer = _staged("stg_customer")
stg_security = _staged("stg_security")
stg_account_deposit = _staged("stg_account_deposit")
stg_account_payment = _staged("stg_account_payment")
stg_collateral = _staged("stg_collateral")
stg_card = _staged("stg_card")
stg_collateral_right = _staged("stg_collateral_right")
stg_card_type = _staged("stg_card_type")
stg_channel = _staged("stg_channel")
stg_service_type = _staged("stg_service_type")
stg_service_name = _staged("stg_service_name")
stg_service_detail = _staged("stg_service_detail")
stg_type_name_channel = _staged("stg_type_name_channel")

# -- dimensions -----------------------------------------------------------------
dim_branch = _dimension("dim_branch")
dim_industry = _dimension("dim_industry")
dim_customer_segment = _dimension("dim_customer_segment")
dim_currency = _dimension("dim_currency")
dim_partner = _dimension("dim_partner")
dim_card_type = _dimension("dim_card_type")
dim_channel = _dimension("dim_channel")
dim_service_type = _dimension("dim_service_type")
dim_service_name = _dimension("dim_service_name")
dim_service_detail = _dimension("dim_service_detail")
dim_type_name_channel = _dimension("dim_type_name_channel")
dim_customer = _dimension("dim_customer")
dim_security = _dimension("dim_security")
dim_account_deposit = _dimension("dim_account_deposit")
dim_account_payment = _dimension("dim_account_payment")
dim_collateral = _dimension("dim_collateral")
dim_card = _dimension("dim_card")
dim_collateral_right = _dimension("dim_collateral_right")

# -- facts ----------------------------------------------------------------------
fact_funds_transfer = _fact("fact_funds_transfer")
fact_card_transaction = _fact("fact_card_transaction")
fact_deposit_balance = _fact("fact_deposit_balance")
fact_payment_balance = _fact("fact_payment_balance")
fact_loan_and_deposit = _fact("fact_loan_and_deposit")
fact_pd_payment_due = _fact("fact_pd_payment_due")
fact_security_value = _fact("fact_security_value")


def fact_funds_transfer_text_join(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """The transfer fact with service detail matched on its text alone: a
    detail text shared by k service names repeats the transfer k times."""
    wh, day = stored_warehouse(spark, data_dir, *PARENTS["fact_funds_transfer"]), as_date(run_date)
    return facts.fact_funds_transfer(
        read_extract(spark, data_dir, "funds_transfers"), day,
        wh.dimension("dim_service_type", day), wh.dimension("dim_service_name", day),
        wh.dimension("dim_channel", day), wh.dimension("dim_service_detail", day),
        detail_text_only=True)


def fact_card_transaction_text_join(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """The card transaction fact with service detail matched on text alone."""
    wh, day = stored_warehouse(spark, data_dir, *PARENTS["fact_card_transaction"]), as_date(run_date)
    return facts.fact_card_transaction(
        read_extract(spark, data_dir, "card_transactions"), day,
        wh.dimension("dim_service_type", day), wh.dimension("dim_service_name", day),
        wh.dimension("dim_channel", day), wh.dimension("dim_service_detail", day),
        wh.dimension("dim_card", day), detail_text_only=True)


def deposit_balance_all_versions(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """The deposit balance fact joined to every customer version, so an
    account repeats once per version of its customer."""
    wh, day = stored_warehouse(spark, data_dir, *PARENTS["fact_deposit_balance"]), as_date(run_date)
    outflow = facts.account_outflow(read_extract(spark, data_dir, "funds_transfers"))
    return facts.fact_deposit_balance(
        read_snapshot(spark, data_dir, "deposit_accounts", day), day,
        wh.dimension("dim_account_deposit", day), wh.dimension("dim_customer", day), outflow,
        all_customer_versions=True)


# -- loads ----------------------------------------------------------------------
def daily_warehouse_load(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """Build a fresh warehouse through the day before ``run_date``, run the
    daily load of ``run_date`` and report every dimension and fact it wrote."""
    day = as_date(run_date)
    root = fresh_folder(spark, "daily-load")
    earlier = [d for d in extract_days(spark, data_dir) if d < day]
    if earlier:
        backfill(spark, data_dir, root, earlier)
    return DailyLoad(Warehouse(spark, root), data_dir, day).run().report()


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from nothing over every extract day, in order."""
    return backfill(spark, data_dir, fresh_folder(spark, "backfill"))


def code_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four dimensions of the bank's own code lists over every extract
    day, with what they are looked up in, and list their versions."""
    wh = Warehouse(spark, fresh_folder(spark, "code-lists"))
    names = ("dim_customer_segment", "dim_currency", "dim_partner", "dim_collateral_right")
    for day in extract_days(spark, data_dir, CODE_LIST_SCHEMAS):
        DailyLoad(wh, data_dir, day, code_lists=True).run(only=with_parents(names))
    return reduce(DataFrame.unionByName, (
        reports.version_fingerprints(wh.dimension(name), BY_NAME[name].spec).select(F.lit(name).alias("table_name"), "*")
        for name in names))


def daily_load_restart(spark: SparkSession, data_dir: str, run_date=LAST_DAY,
                       stop_after: int = 14) -> DataFrame:
    """Interrupt the daily load of ``run_date`` after ``stop_after`` steps,
    run it again, and once more after it completed; report the row count of
    every stored dimension and fact table."""
    day = as_date(run_date)
    root = fresh_folder(spark, "restart")
    earlier = [d for d in extract_days(spark, data_dir) if d < day]
    if earlier:
        backfill(spark, data_dir, root, earlier)
    DailyLoad(Warehouse(spark, root), data_dir, day).run(stop_after=stop_after)
    DailyLoad(Warehouse(spark, root), data_dir, day).run()
    wh = Warehouse(spark, root)
    DailyLoad(wh, data_dir, day).run()
    return spark.createDataFrame(list(stored_rows(wh).items()), "table_name string, row_count long")


def stored_rows(wh: Warehouse) -> dict[str, int]:
    """Rows of each whole dimension and fact: all versions, all days."""
    rows = {d.name: wh.record(d.name, wh.days(d.name)[-1])["row_count"] for d in DIMENSIONS}
    return rows | {f: sum(wh.record(f, day)["row_count"] for day in wh.days(f)) for f in FACTS}


def warehouse_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day as it stood in the evening, then rerun each day's facts with the
    transactions that came late, and count what changed."""
    wh, reruns = _reruns(spark, data_dir)
    return reduce(DataFrame.unionByName, (
        reports.partition_changes(before[fact], wh.read_day(fact, day)).select(
            F.lit(day).alias("run_date"), F.lit(fact).alias("table_name"), "*")
        for day, before in reruns.items() for fact in FACTS))


def _reruns(spark: SparkSession, data_dir: str) -> tuple[Warehouse, dict[dt.date, dict[str, DataFrame]]]:
    """A warehouse with every day loaded and run again, and each day's earlier facts."""
    wh = Warehouse(spark, fresh_folder(spark, "day-rerun"))
    days = extract_days(spark, data_dir)
    for day in days:
        DailyLoad(wh, data_dir, day, arrived_by=day).run()
    earlier = {day: {fact: wh.read_day(fact, day) for fact in FACTS} for day in days}
    for day in days:
        rerun_day(wh, data_dir, day)
    return wh, earlier


def daily_load_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row count of every stored table at each load and rerun of a business day."""
    return _reruns(spark, data_dir)[0].history()


def missed_day_catch_up(spark: SparkSession, data_dir: str, missed=EXAMPLE_DAY) -> DataFrame:
    """Load every extract day but one, then the missed one, and report the stored rows
    of each table before and after."""
    wh, missed = Warehouse(spark, fresh_folder(spark, "catch-up")), as_date(missed)
    for day in extract_days(spark, data_dir):
        if day != missed:
            DailyLoad(wh, data_dir, day).run()
    before = stored_rows(wh)
    catch_up(wh, data_dir, missed)
    after = stored_rows(wh)
    return spark.createDataFrame([(t, before[t], after[t]) for t in before], "table_name string, rows_before long, rows_after long")


def fact_source_reconciliation(spark: SparkSession, data_dir: str, side_root: str | None = None) -> DataFrame:
    """For each extract day and fact: how many source rows were loaded, and how many
    were left out for which reason. The latter are stored under ``side_root``."""
    wh = stored_warehouse(spark, data_dir, *FACTS)
    side_root = side_root or fresh_folder(spark, "left-out")
    return reduce(DataFrame.unionByName, (
        reconcile(DailyLoad(wh, data_dir, day), side_root) for day in extract_days(spark, data_dir)))


def validated_warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse from rows that pass validation, and report each day's tables.

    The others are stored with their reason. A bad row thus neither stops a day nor
    makes its customer or account look deleted.
    """
    root = root or fresh_folder(spark, "validated")
    extract_quarantine(spark, data_dir, root)
    wh = Warehouse(spark, f"{root}/warehouse")
    return reduce(DataFrame.unionByName, (
        DailyLoad(wh, f"{root}/passed", day, feeds_dir=data_dir, held_dir=f"{root}/held").run().report()
        .select(F.lit(day).alias("run_date"), "*") for day in extract_days(spark, data_dir)))


# -- generic history law on single tables ----------------------------------------
def _scd2_over_days(spark: SparkSession, data_dir: str, table: str, spec: Scd2Spec,
                    snapshot_of, days) -> DataFrame:
    wh = Warehouse(spark, fresh_folder(spark, f"scd2-{table}"))
    for day in days:
        wh.begin()
        apply_snapshot_day(wh, spec.surrogate_key, spec, snapshot_of(day), day)
        wh.commit(day)
    return wh.dimension(spec.surrogate_key)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 history law on payment accounts over every extract day."""
    spec = Scd2Spec("surrogate_id", "account_payment_id",
                    ("customer_id", "account_status", "opening_branch", "open_date", "updated_at"))
    days = extract_days(spark, data_dir, ["payment_accounts"])
    return _scd2_over_days(
        spark, data_dir, "payment_accounts", spec,
        lambda d: read_snapshot(spark, data_dir, "payment_accounts", d).distinct(), days)


def scd2_hash_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch dimension, with changes detected by fingerprint instead of values."""
    spec = Scd2Spec("dim_branch_id", "branch_id",
                    ("branch_name", "description", "parent_branch", "level_code"), compare="hash")
    days = extract_days(spark, data_dir, ["branches"])
    return _scd2_over_days(
        spark, data_dir, "branches", spec,
        lambda d: staging.stg_branch(read_snapshot(spark, data_dir, "branches", d)), days)


def scd2_initial(spark: SparkSession, data_dir: str, day=FIRST_DAY) -> DataFrame:
    """First load of a customer history: every key current, numbered in key order."""
    spec = Scd2Spec("surrogate_id", "customer_id",
                    ("name", "segment_code", "marital_status", "income_level", "branch_code"))
    snap = (
        read_snapshot(spark, data_dir, "customers", day).distinct()
        .where(F.col("customer_id").isNotNull())
        .withColumn("name", F.trim("name"))
        .select(spec.business_key, *spec.tracked)
    )
    return initial_load(snap, spec, day)


def scd2_classify(spark: SparkSession, data_dir: str, previous_day=EXAMPLE_DAY,
                  current_day=LAST_DAY) -> DataFrame:
    """Deposit accounts as new, changed, deleted or unchanged between two days."""
    tracked = ["customer_id", "deposit_type", "deposit_term", "maturity_date", "opening_branch",
               "created", "updated"]
    prev = read_snapshot(spark, data_dir, "deposit_accounts", previous_day)
    cur = read_snapshot(spark, data_dir, "deposit_accounts", current_day)
    return classify_snapshots(prev, cur, "deposit_id", tracked)


def dim_merge_upsert(spark: SparkSession, data_dir: str, target_day=EXAMPLE_DAY,
                     source_day=LAST_DAY) -> DataFrame:
    """Store one day's payment accounts, merge the next day's snapshot into
    them on the account id (open_date kept from the stored row) and return the
    table as it is then stored."""
    table = KeyedTable(spark, fresh_folder(spark, "merge"), EXTRACT_SCHEMAS["payment_accounts"], "account_payment_id")
    accounts = read_extract(spark, data_dir, "payment_accounts")
    snapshot = lambda day: accounts.where(F.col("extract_date") == F.lit(as_date(day))).distinct()
    table.upsert(snapshot(target_day))
    table.upsert(snapshot(source_day), keep=("open_date",))
    return table.read()


# -- table history ----------------------------------------------------------------
def _payment_due_history(spark: SparkSession, data_dir: str) -> HistoryTable:
    schema = EXTRACT_SCHEMAS["payment_dues"]
    table = HistoryTable(spark, fresh_folder(spark, "history"), schema)
    dues = read_extract(spark, data_dir, "payment_dues")
    for day in extract_days(spark, data_dir, ["payment_dues"]):
        table.append(dues.where(F.col("extract_date") == F.lit(day)))
    return table


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's past-due list as a load and list the loads."""
    return _payment_due_history(spark, data_dir).history()


def as_of_version(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The past-due history table as it stood after load ``version``."""
    return _payment_due_history(spark, data_dir).as_of_version(version)


# The same read in SQL: the rows of loads from the last full replace at or
# before :version through :version, failing for a version never committed.
AS_OF_VERSION_SQL = """
SELECT customer_id, pd_account_id, pd_maturity_date, pd_num_overdue_day, pd_rates_principal,
       pd_rates_interest, penalty_amt_principal, penalty_amt_interest, tot_penalty, pd_loan_type,
       extract_date
FROM {history}
WHERE load_id <= :version
  AND load_id >= (SELECT coalesce(max(load_id), 1) FROM {loads}
                  WHERE operation = 'replace' AND load_id <= :version)
  AND (SELECT CASE WHEN count(*) = 1 THEN true
                   ELSE raise_error('unknown load id') END
       FROM {loads} WHERE load_id = :version)
"""


def as_of_version_sql(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """The earlier-version read issued as a parameterized SQL statement."""
    table = _payment_due_history(spark, data_dir)
    return spark.sql(AS_OF_VERSION_SQL, args={"version": version},
                     history=table.history_rows(), loads=table.loads())


def as_of_timestamp(spark: SparkSession, data_dir: str, instant=None) -> DataFrame:
    """The past-due history table as it stood at an instant (default: halfway
    between the second and third commits, which reads the second load)."""
    table = _payment_due_history(spark, data_dir)
    if instant is None:
        times = [r[0] for r in table.loads().orderBy("load_id").select(F.unix_micros("committed_at")).collect()]
        micros = (times[1] + times[2]) // 2 if len(times) > 2 else times[-1]
        instant = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return table.as_of_timestamp(instant)


# -- checks -----------------------------------------------------------------------
def check_unique(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
    """Customer ids occurring more than once in one day's extract."""
    rows = read_extract(spark, data_dir, "customers").where(F.col("extract_date") == F.lit(as_date(day)))
    return quality.check_unique(rows, "customer_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer extract rows without a customer id, per extract day."""
    return quality.check_not_null(read_extract(spark, data_dir, "customers"), "customer_id",
                                  ["extract_date"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch level codes outside the accepted list (1, 2)."""
    return quality.check_accepted_values(read_extract(spark, data_dir, "branches"), "level_code", [1, 2])


def check_suite(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """The declared column assertions as recorded by the daily load of ``day``."""
    return stored_warehouse(spark, data_dir, "check_suite").read_day("check_suite", as_date(day))


def extract_quarantine(spark: SparkSession, data_dir: str, side_root: str | None = None) -> DataFrame:
    """Validate every entity extract, store the rows set aside with their
    reason, and count them per table, day and reason. The other rows are
    stored as extracts of their own in ``<side_root>/passed``, which a daily load
    can read in place of the raw ones, and those set aside in ``<side_root>/held``."""
    side_root = side_root or fresh_folder(spark, "quarantine")

    def validate(table: str) -> DataFrame:
        tagged = materialize(quality.quarantine(read_extract(spark, data_dir, table), ENTITY_KEYS[table],
                                                date_columns=TEXT_DATES.get(table, ())), "quarantine")
        held = tagged.where(F.col("reason").isNotNull())
        held.write.parquet(f"{side_root}/held/{table}.parquet")
        tagged.where(F.col("reason").isNull()).drop("reason", "copies").write.parquet(f"{side_root}/passed/{table}.parquet")
        return (held.groupBy("extract_date", "reason").agg(F.sum("copies").cast("long").alias("rows"))
                .select(F.lit(table).alias("table_name"), "extract_date", "reason", "rows"))

    with ThreadPoolExecutor(len(ENTITY_TABLES)) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(validate, ENTITY_TABLES)))


def extract_csv_roundtrip(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY,
                          folder: str | None = None) -> DataFrame:
    """Write one day of customers as a headed CSV extract and read it back."""
    folder = folder or fresh_folder(spark, "csv")
    rows = read_extract(spark, data_dir, "customers").where(F.col("extract_date") == F.lit(as_date(day)))
    write_csv_extract(rows, folder)
    return read_csv_extract(spark, folder, EXTRACT_SCHEMAS["customers"])


# -- reports ----------------------------------------------------------------------
def account_outflow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing amount and transfer count per sending account, whole feed."""
    return reports.account_outflow_totals(read_extract(spark, data_dir, "funds_transfers"))


def _transfer_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = stored_warehouse(spark, data_dir, *PARENTS["fact_funds_transfer"])
    return facts.transfers_by_booking_day(
        read_extract(spark, data_dir, "funds_transfers"),
        wh.dimension("dim_service_type"), wh.dimension("dim_service_name"),
        wh.dimension("dim_channel"), wh.dimension("dim_service_detail"))


def channel_daily_volume(spark: SparkSession, data_dir: str, first_day=FEED_START,
                         last_day=LAST_DAY) -> DataFrame:
    """Daily transfer count and amount per channel label."""
    rows = _transfer_fact_rows(spark, data_dir).where(
        F.col("dtf_day_id").between(F.lit(as_date(first_day)), F.lit(as_date(last_day))))
    return reports.channel_daily_volume(rows, stored_warehouse(spark, data_dir, "dim_channel").dimension("dim_channel"))


def card_transaction_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily card transaction count and amount per channel label and service type."""
    return reports.card_transaction_daily_volume(read_extract(spark, data_dir, "card_transactions"))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's successful transfers with a running total per currency."""
    return reports.account_statement(read_extract(spark, data_dir, "funds_transfers"))


def customer_product_summary(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """Number and value of all products that each customer holds on one day."""
    return reports.customer_product_summary(*(read_snapshot(spark, data_dir, t, run_date) for t in (
        "customers", "payment_accounts", "deposit_accounts", "cards", "loans", "securities")))


def transfer_volume_in_vnd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer volume per currency and status, also in VND at the day's rate."""
    return reports.transfer_volume_in_vnd(read_extract(spark, data_dir, "funds_transfers"),
                                          read_extract(spark, data_dir, "currencies"))


def customer_transfer_volume_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer volume by the sender's branch and segment on the booking day, so that
    later changes do not rewrite past reports."""
    names = ("dim_account_payment", "dim_account_deposit", "dim_customer")
    wh = stored_warehouse(spark, data_dir, *names)
    return reports.customer_transfer_volume(read_extract(spark, data_dir, "funds_transfers"), *map(wh.dimension, names),
                                            extract_days(spark, data_dir)[0])


def dimension_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension and extract day: versions opened, closed and carried over,
    to spot unusual extracts."""
    wh = stored_warehouse(spark, data_dir, *(d.name for d in DIMENSIONS))
    versions = [wh.dimension(d.name).select(F.lit(d.name).alias("table_name"), "dtf_start_date", "dtf_end_date")
                for d in DIMENSIONS]
    return reports.dimension_version_changes(reduce(DataFrame.unionByName, versions), extract_days(spark, data_dir))


def late_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that arrived after their booking day ended."""
    return reports.late_transfers(read_extract(spark, data_dir, "funds_transfers"))


def late_day_rerun(spark: SparkSession, data_dir: str, first_day=FEED_START,
                   last_day=LAST_DAY) -> DataFrame:
    """Rerun the transfer fact of days that received late rows."""
    return reports.late_day_rerun(spark, _transfer_fact_rows(spark, data_dir),
                                  fresh_folder(spark, "late-rerun"), as_date(first_day),
                                  as_date(last_day))


def customer_surrogate_keys(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """Customers of one day numbered 1..n in key order, distributed."""
    return reports.customer_surrogate_keys(read_snapshot(spark, data_dir, "customers", day))


def customer_version_as_of(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
    """The customer version valid on ``day`` for every customer."""
    return valid_on(stored_warehouse(spark, data_dir, "dim_customer").dimension("dim_customer"), as_date(day))


def orphan_accounts(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
    """Accounts whose customer is missing from the same day's customer extract."""
    return reports.orphan_accounts(
        read_snapshot(spark, data_dir, "payment_accounts", day),
        read_snapshot(spark, data_dir, "deposit_accounts", day),
        read_snapshot(spark, data_dir, "customers", day))


def customer_net_balance(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """Per customer: the day's net deposit and payment balances and their sum."""
    wh, day = stored_warehouse(spark, data_dir, "fact_deposit_balance", "fact_payment_balance"), as_date(run_date)
    return reports.customer_net_balance(wh.read_day("fact_deposit_balance", day),
                                        wh.read_day("fact_payment_balance", day))


def branch_deposit_totals(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """Deposit accounts and net deposit balance per branch for the run date."""
    wh, day = stored_warehouse(spark, data_dir, "fact_deposit_balance"), as_date(run_date)
    return reports.branch_deposit_totals(wh.read_day("fact_deposit_balance", day),
                                         wh.dimension("dim_account_deposit"))


def overdue_exposure_by_branch(spark: SparkSession, data_dir: str, run_date=EXAMPLE_DAY) -> DataFrame:
    """Outstanding balance of overdue loans per branch for the run date."""
    wh, day = stored_warehouse(spark, data_dir, "fact_loan_and_deposit"), as_date(run_date)
    return reports.overdue_exposure_by_branch(wh.read_day("fact_loan_and_deposit", day))


def transfer_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transfer feed into a table keyed by transaction id, one
    arrival day at a time, the latest arrival of each transfer winning."""
    table = KeyedTable(spark, fresh_folder(spark, "transfer-upsert"), EXTRACT_SCHEMAS["funds_transfers"],
                       "transaction_id", newest_by="loaded_at")
    feed = read_extract(spark, data_dir, "funds_transfers")
    arrival = F.to_date("loaded_at")
    for day, in feed.select(arrival.alias("day")).where("day is not null").distinct().orderBy("day").collect():
        table.upsert(feed.where(arrival == F.lit(day)))
    return table.read()


def warehouse_sql_adhoc(spark: SparkSession, data_dir: str,
                        sql: str = reports.ADHOC_SEGMENT_BALANCE_SQL) -> DataFrame:
    """Run analyst SQL over the finished staging (last day), dimension and fact tables."""
    wh = stored_warehouse(spark, data_dir)
    tables = {d.name: wh.dimension(d.name) for d in DIMENSIONS}
    tables.update({f: wh.read_day(f) for f in FACTS})
    tables.update({d.staging: wh.read_day(d.staging, wh.days(d.staging)[-1])
                   for d in DIMENSIONS})
    return reports.warehouse_sql(spark, tables, sql)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment account's balance after outgoing transfers, for the example day."""
    return fact_payment_balance(spark, data_dir)


def _transfer_fact_for(spark: SparkSession, data_dir: str, day) -> DataFrame:
    wh, day = stored_warehouse(spark, data_dir, *PARENTS["fact_funds_transfer"]), as_date(day)
    return facts.fact_funds_transfer(
        read_extract(spark, data_dir, "funds_transfers"), day,
        wh.dimension("dim_service_type", day), wh.dimension("dim_service_name", day),
        wh.dimension("dim_channel", day), wh.dimension("dim_service_detail", day))


def fact_day_rerun(spark: SparkSession, data_dir: str,
                   run_dates=(FIRST_DAY, EXAMPLE_DAY, FIRST_DAY, "2026-03-05")) -> DataFrame:
    """Write the transfer fact for each run date in turn into one table, each
    write replacing only its own day's partition, and return the table."""
    from vaultline.sources.tables import read_partitioned

    root = fresh_folder(spark, "fact-rerun")
    schema = None
    for day in run_dates:
        rows = _transfer_fact_for(spark, data_dir, day)
        schema = rows.schema
        write_partition(rows.drop("dtf_day_id"), root, "dtf_day_id", as_date(day))
    body = StructType([f for f in schema.fields if f.name != "dtf_day_id"]).add("dtf_day_id", "date")
    return read_partitioned(spark, root, body).select(*schema.fieldNames())


def fact_day_append(spark: SparkSession, data_dir: str,
                    run_dates=(FIRST_DAY, EXAMPLE_DAY, FIRST_DAY)) -> DataFrame:
    """Append the transfer fact of each run date to one table without
    removing anything, so a rerun day appears twice; return the table."""
    root = fresh_folder(spark, "fact-append")
    schema = None
    for day in run_dates:
        rows = _transfer_fact_for(spark, data_dir, day)
        schema = rows.schema
        rows.write.mode("append").partitionBy("dtf_day_id").parquet(root)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
