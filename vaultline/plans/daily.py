"""The daily warehouse load, the backfill, and loads that repair earlier days.

``daily_load`` applies one business day to a stored warehouse in dependency
order: summaries of the transaction feeds; code dimensions; customer and security;
accounts and collateral; card and collateral right; the facts; the past-due fact
after the loan fact of the same day; then the data-quality suite. The day becomes
visible in one commit at the end. A load that stopped part-way is simply run again
and goes on from its finished tables.

``rerun_day`` replaces a day's facts after late transactions, ``catch_up`` loads a
day that was missed and applies the later days again on top, and ``roll_back``
takes back a day and all after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import run_date as run_date_of
from vaultline.operators.quality import Check, run_checks
from vaultline.operators.scd2 import Scd2Spec, apply_day, empty_dimension
from vaultline.plans import facts, staging
from vaultline.plans.dimensions import BY_NAME, DIMENSIONS, EXTRACT_OF
from vaultline.sources.extracts import as_date, extract_days, on_day, read_extract, read_snapshot
from vaultline.session import ScratchRun
from vaultline.sources.schemas import ENTITY_KEYS
from vaultline.sources.warehouse import Warehouse

FACTS = [
    "fact_funds_transfer", "fact_card_transaction", "fact_deposit_balance",
    "fact_payment_balance", "fact_loan_and_deposit", "fact_security_value",
    "fact_pd_payment_due",
]

# What the loads keep of the transaction feeds: the codes in use, and each account's
# outgoing total per day of arrival. A new load adds what has arrived since.
FEED_CODES, FEED_OUTFLOW = "feed_codes", "feed_outflow"

# The tables that each table is built from. A staging table has the parents of
# its dimension, which is built from it alone.
PARENTS = {
    "dim_channel": (FEED_CODES,),
    "dim_service_type": (FEED_CODES,),
    "dim_service_name": (FEED_CODES,),
    "dim_service_detail": (FEED_CODES,),
    "dim_type_name_channel": (FEED_CODES,),
    "dim_customer": ("dim_branch", "dim_industry", "dim_customer_segment"),
    "dim_security": ("dim_partner",),
    "dim_account_deposit": ("dim_customer", "dim_branch"),
    "dim_account_payment": ("dim_customer", "dim_branch"),
    "dim_collateral": ("dim_customer",),
    "dim_card": ("dim_account_payment", "dim_card_type", "dim_branch"),
    "dim_collateral_right": ("dim_collateral",),
    "fact_funds_transfer": ("dim_service_type", "dim_service_name", "dim_channel", "dim_service_detail"),
    "fact_card_transaction": ("dim_service_type", "dim_service_name", "dim_channel", "dim_service_detail",
                              "dim_card"),
    "fact_deposit_balance": ("dim_account_deposit", "dim_customer", FEED_OUTFLOW),
    "fact_payment_balance": ("dim_account_payment", "dim_customer", FEED_OUTFLOW),
    "fact_loan_and_deposit": ("dim_customer", "dim_collateral", "dim_collateral_right", "dim_industry",
                              "dim_branch"),
    "fact_security_value": ("dim_security",),
    "fact_pd_payment_due": ("fact_loan_and_deposit",),
    "check_suite": ("dim_branch", "dim_industry", "dim_customer_segment"),
}


def with_parents(tables) -> set[str]:
    """``tables`` and everything that they are built from."""
    needed, left = set(), list(tables)
    while left:
        name = left.pop()
        if name not in needed:
            needed.add(name)
            left += PARENTS.get(name, ())
    return needed


# The declared column assertions: (table, column, check, accepted values).
CHECK_SUITE = [
    Check("stg_branch", "branch_id", "unique"),
    Check("stg_branch", "branch_id", "not_null"),
    Check("stg_industry", "industry_id", "unique"),
    Check("stg_industry", "industry_id", "not_null"),
    Check("stg_customer_segment", "segment_code", "unique"),
    Check("stg_customer_segment", "segment_code", "not_null"),
    Check("stg_customer_segment", "segment_name", "not_null"),
    Check("dim_branch", "dim_branch_id", "unique"),
    Check("dim_branch", "dim_branch_id", "not_null"),
    Check("dim_branch", "branch_id", "not_null"),
    Check("dim_branch", "branch_name", "not_null"),
    Check("dim_branch", "dtf_start_date", "not_null"),
    Check("dim_branch", "level_code", "accepted_values", (1, 2)),
    Check("dim_branch", "dtf_current_flag", "accepted_values", ("Y", "N")),
    Check("dim_industry", "dim_industry_id", "unique"),
    Check("dim_industry", "dim_industry_id", "not_null"),
    Check("dim_industry", "industry_id", "not_null"),
    Check("dim_industry", "industry_name", "not_null"),
    Check("dim_industry", "dtf_start_date", "not_null"),
    Check("dim_industry", "dtf_current_flag", "accepted_values", ("Y", "N")),
    Check("dim_customer_segment", "dim_cusseg_id", "unique"),
    Check("dim_customer_segment", "dim_cusseg_id", "not_null"),
    Check("dim_customer_segment", "segment_code", "not_null"),
    Check("dim_customer_segment", "segment_name", "not_null"),
    Check("dim_customer_segment", "dtf_start_date", "not_null"),
    Check("dim_customer_segment", "dtf_current_flag", "accepted_values", ("Y", "N")),
]


def _next(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=1)


class DayInputs:
    """The extracts a daily run reads, each scanned lazily with pushdown.

    ``feeds_dir`` holds the two transaction feeds if they are not in ``data_dir``.
    Facts see only feed rows that arrived by the end of day ``arrived_by``, if it is given.
    """

    def __init__(self, spark: SparkSession, data_dir: str, day: dt.date, feeds_dir: str | None = None,
                 arrived_by: dt.date | None = None):
        self.spark, self.data_dir, self.day = spark, data_dir, day
        self.feeds_dir = feeds_dir or data_dir
        self.arrived_by = arrived_by

    def snapshot(self, table: str) -> DataFrame:
        return read_snapshot(self.spark, self.data_dir, table, self.day)

    def arrived(self, feed: DataFrame) -> DataFrame:
        """The rows of a feed that the facts see."""
        return feed.where(F.col("loaded_at") < F.lit(_next(self.arrived_by)).cast("timestamp_ntz")) if self.arrived_by else feed

    @cached_property
    def transfers(self) -> DataFrame:
        return read_extract(self.spark, self.feeds_dir, "funds_transfers")

    @cached_property
    def card_transactions(self) -> DataFrame:
        return read_extract(self.spark, self.feeds_dir, "card_transactions")


class DailyLoad:
    """One business day applied to a stored warehouse.

    With ``code_lists``, segments, currencies, partners and collateral rights come
    from the bank's own lists in ``data_dir``; otherwise from the codes in use.
    ``held_dir`` holds rows of the extracts that were set aside (``<table>.parquet``). A key
    that a day has only there is not taken as deleted.
    """

    def __init__(self, wh: Warehouse, data_dir: str, day, cvv_salt: str | None = None,
                 feeds_dir: str | None = None, code_lists: bool = False,
                 arrived_by: dt.date | None = None, held_dir: str | None = None):
        self.wh = wh
        self.spark = wh.spark
        self.day = as_date(day)
        self.inputs = DayInputs(self.spark, data_dir, self.day, feeds_dir, arrived_by)
        self.cvv_salt = cvv_salt
        self.code_lists = code_lists
        self.held_dir = held_dir

    # -- lookups of dimensions as they stand after this day ------------
    def dim(self, name: str) -> DataFrame:
        return self.wh.dimension(name, self.day)

    # -- transaction feeds -------------------------------------------------
    def _new_arrivals(self, feed: DataFrame, table: str) -> tuple[DataFrame, dict | None]:
        """The feed rows not yet summarized for good, and the newest summary.

        The last day in a feed may still grow, so it is always read again.
        """
        known = [self.wh.record(table, d) for d in self.wh.days(table)]
        last = max(known, key=lambda r: r["complete_to"], default=None)
        if last is None:
            return feed, None
        start = _next(dt.date.fromisoformat(last["complete_to"]))
        return feed.where(F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")), last

    def _complete_to(self) -> str:
        """The last day of arrival for which both feeds are sure to be complete."""
        newest = [feed.agg(F.to_date(F.max("loaded_at"))).first()[0] or dt.date(1970, 1, 2)
                  for feed in (self.inputs.transfers, self.inputs.card_transactions)]
        return (min(newest) - dt.timedelta(days=1)).isoformat()

    def sum_up_codes(self) -> None:
        """The distinct service and channel codes that both feeds have used so far."""
        names = ("service_type", "service_name", "service_detail", "channel")
        transfers, last = self._new_arrivals(self.inputs.transfers, FEED_CODES)
        cards, _ = self._new_arrivals(self.inputs.card_transactions, FEED_CODES)
        codes = transfers.select(F.lit("F").alias("feed"), *names).distinct().unionByName(
            cards.select(F.lit("C").alias("feed"), *(F.col(f"card_{n}").alias(n) for n in names)).distinct())
        if last:
            codes = codes.unionByName(self.wh.read_day(FEED_CODES, dt.date.fromisoformat(last["load_day"]))).distinct()
        self.wh.write_day("feed", FEED_CODES, self.day, codes, complete_to=self._complete_to())

    def codes(self, feed: str) -> DataFrame:
        """The distinct codes of one feed, under the feed's own column names."""
        rows = self.wh.read_day(FEED_CODES, self.day).where(F.col("feed") == feed).drop("feed")
        return rows if feed == "F" else rows.select(*(F.col(c).alias(f"card_{c}") for c in rows.columns))

    def sum_up_outflow(self) -> None:
        """Outgoing totals per day of arrival and account; a load adds the new days."""
        transfers, last = self._new_arrivals(self.inputs.transfers, FEED_OUTFLOW)
        arrived = F.coalesce(F.to_date("loaded_at"), F.lit(dt.date(1970, 1, 1)))
        # Earlier parts stay where they are; each counts up to the day that was complete then.
        parts = last["parts"] if last else []
        if last and last["complete_to"] > max((upto for _, upto in parts), default=""):
            parts = [*parts, [last["path"], last["complete_to"]]]
        self.wh.write_day("feed", FEED_OUTFLOW, self.day, facts.account_outflow(transfers.withColumn("arrived", arrived), "arrived"),
                          complete_to=self._complete_to(), parts=parts)

    def outflow(self) -> DataFrame:
        """Outgoing totals per account, of all transfers that the facts see."""
        return facts.add_outflow(self.wh.read_parts(FEED_OUTFLOW, self.day, "arrived"), self.inputs.arrived_by)

    # -- staging ---------------------------------------------------------
    def build_staging(self, name: str) -> DataFrame:
        i, d = self.inputs, self.dim
        builders = {
            "stg_branch": lambda: staging.stg_branch(i.snapshot("branches")),
            "stg_industry": lambda: staging.stg_industry(i.snapshot("industries")),
            "stg_customer_segment": lambda: staging.stg_customer_segment(i.snapshot("customers")),
            "stg_currency": lambda: staging.stg_currency(
                i.transfers.where(on_day(F.col("booking_date"), self.day))),
            "stg_partner": lambda: staging.stg_partner(i.snapshot("securities")),
            "stg_card_type": lambda: staging.stg_card_type(i.snapshot("cards")),
            "stg_channel": lambda: staging.stg_channel(self.codes("F"), self.codes("C")),
            "stg_service_type": lambda: staging.stg_service_type(self.codes("F"), self.codes("C")),
            "stg_service_name": lambda: staging.stg_service_name(self.codes("F"), self.codes("C")),
            "stg_service_detail": lambda: staging.stg_service_detail(self.codes("F"), self.codes("C")),
            "stg_type_name_channel": lambda: staging.stg_type_name_channel(self.codes("F"), self.codes("C")),
            "stg_customer": lambda: staging.stg_customer(
                i.snapshot("customers"), d("dim_branch"), d("dim_industry"), d("dim_customer_segment")),
            "stg_security": lambda: staging.stg_security(i.snapshot("securities"), d("dim_partner")),
            "stg_account_deposit": lambda: staging.stg_account_deposit(
                i.snapshot("deposit_accounts"), d("dim_customer"), d("dim_branch")),
            "stg_account_payment": lambda: staging.stg_account_payment(
                i.snapshot("payment_accounts"), d("dim_customer"), d("dim_branch")),
            "stg_collateral": lambda: staging.stg_collateral(i.snapshot("collaterals"), d("dim_customer")),
            "stg_card": lambda: staging.stg_card(
                i.snapshot("cards"), d("dim_account_payment"), d("dim_card_type"), d("dim_branch"),
                self.cvv_salt),
            "stg_collateral_right": lambda: staging.stg_collateral_right(
                i.snapshot("loans"), d("dim_collateral")),
        }
        if self.code_lists:
            builders |= {
                "stg_customer_segment": lambda: staging.listed_codes(i.snapshot("customer_segments"), "segment_code"),
                "stg_currency": lambda: staging.listed_codes(i.snapshot("currencies"), "currency_code"),
                "stg_partner": lambda: staging.listed_codes(i.snapshot("partners"), "partner_code"),
                "stg_collateral_right": lambda: staging.listed_collateral_rights(
                    i.snapshot("collateral_rights"), d("dim_collateral")),
            }
        return builders[name]()

    def stage(self, name: str) -> DataFrame:
        if not self.wh.has(name, self.day):
            self.wh.write_day("staging", name, self.day, self.build_staging(name))
        return self.wh.read_day(name, self.day)

    # -- dimensions ------------------------------------------------------
    def update_dimension(self, name: str) -> None:
        dim = BY_NAME[name]
        held = None
        if self.held_dir and name in EXTRACT_OF:
            table = EXTRACT_OF[name]
            key = ENTITY_KEYS[table]
            # A key with good rows too is judged by those, even where staging leaves them out.
            held = (read_snapshot(self.spark, self.held_dir, table, self.day).select(key).where(F.col(key).isNotNull()).distinct()
                    .join(self.inputs.snapshot(table).select(key), key, "left_anti"))
        apply_snapshot_day(self.wh, name, dim.spec, self.stage(dim.staging), self.day, held)

    # -- facts -----------------------------------------------------------
    def build_fact(self, name: str) -> DataFrame:
        i, d, day = self.inputs, self.dim, self.day
        transfers, cards = i.arrived(i.transfers), i.arrived(i.card_transactions)
        if name == "fact_funds_transfer":
            return facts.fact_funds_transfer(transfers, day, d("dim_service_type"),
                                             d("dim_service_name"), d("dim_channel"),
                                             d("dim_service_detail"))
        if name == "fact_card_transaction":
            return facts.fact_card_transaction(cards, day, d("dim_service_type"),
                                               d("dim_service_name"), d("dim_channel"),
                                               d("dim_service_detail"), d("dim_card"))
        if name == "fact_deposit_balance":
            return facts.fact_deposit_balance(i.snapshot("deposit_accounts"), day,
                                              d("dim_account_deposit"), d("dim_customer"), self.outflow())
        if name == "fact_payment_balance":
            return facts.fact_payment_balance(i.snapshot("payment_accounts"), day,
                                              d("dim_account_payment"), d("dim_customer"), self.outflow())
        if name == "fact_loan_and_deposit":
            return facts.fact_loan_and_deposit(i.snapshot("loans"), day, d("dim_customer"),
                                               d("dim_collateral"), d("dim_collateral_right"),
                                               d("dim_industry"), d("dim_branch"))
        if name == "fact_security_value":
            return facts.fact_security_value(i.snapshot("securities"), day, d("dim_security"))
        if name == "fact_pd_payment_due":
            return facts.fact_pd_payment_due(i.snapshot("payment_dues"), day,
                                             self.wh.read_day("fact_loan_and_deposit", day))
        raise KeyError(name)

    def write_fact(self, name: str) -> None:
        self.wh.write_day("fact", name, self.day, self.build_fact(name))

    # -- checks ----------------------------------------------------------
    def check_suite(self) -> DataFrame:
        tables = {
            "stg_branch": self.wh.read_day("stg_branch", self.day),
            "stg_industry": self.wh.read_day("stg_industry", self.day),
            "stg_customer_segment": self.wh.read_day("stg_customer_segment", self.day),
            "dim_branch": self.dim("dim_branch"),
            "dim_industry": self.dim("dim_industry"),
            "dim_customer_segment": self.dim("dim_customer_segment"),
        }
        return run_checks(tables, CHECK_SUITE)

    def run_checks(self) -> None:
        self.wh.write_day("checks", "check_suite", self.day, self.check_suite())

    # -- the whole day ---------------------------------------------------
    def steps(self) -> dict[str, Callable[[], None]]:
        """What writes each table of the day; every table comes after its parents."""
        return {
            FEED_CODES: self.sum_up_codes,
            FEED_OUTFLOW: self.sum_up_outflow,
            **{d.name: partial(self.update_dimension, d.name) for d in sorted(DIMENSIONS, key=lambda d: d.step)},
            **{name: partial(self.write_fact, name) for name in FACTS},
            "check_suite": self.run_checks,
        }

    def apply(self, only: set[str] | None = None, stop_after: int | None = None, parallelism: int = 8) -> DailyLoad:
        """Write every table of the day that the open load lacks, or those in ``only``
        (which must hold their parents too). A table is begun as soon as its parents are
        written; up to ``parallelism`` are built as concurrent Spark jobs, which keeps the
        cluster busy while small code dimensions are built. ``stop_after`` ends after
        that many tables."""
        waiting = {name: step for name, step in self.steps().items()
                   if (only is None or name in only) and not self.wh.has(name, self.day)}
        waiting = dict(list(waiting.items())[:stop_after])
        running: dict[Future, str] = {}
        # Every table of the day is written when this ends; what it kept in
        # between is no longer read.
        with ScratchRun(self.spark) as scratch, ThreadPoolExecutor(
                max_workers=max(1, parallelism), initializer=scratch.adopt) as pool:
            while waiting or running:
                unwritten = {*waiting, *running.values()}
                for name in [name for name in waiting if unwritten.isdisjoint(PARENTS.get(name, ()))]:
                    running[pool.submit(waiting.pop(name))] = name
                for future in wait(running, return_when=FIRST_COMPLETED).done:
                    del running[future]
                    future.result()
        return self

    def run(self, stop_after: int | None = None, parallelism: int = 8, only: set[str] | None = None) -> DailyLoad:
        """Load the day and commit it. With ``stop_after`` the load ends early and
        uncommitted, as an interrupted one would; the next run goes on from there."""
        self.wh.begin()
        self.apply(only, stop_after, parallelism)
        if stop_after is None:
            self.wh.commit(self.day)
        return self

    def report(self) -> DataFrame:
        """One row per dimension and fact: table_name, row_count after the day."""
        names = [d.name for d in DIMENSIONS] + FACTS
        rows = [(n, int(self.wh.record(n, self.day)["row_count"])) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count long")


def apply_snapshot_day(wh: Warehouse, name: str, spec: Scd2Spec, snapshot: DataFrame, day: dt.date,
                       held: DataFrame | None = None) -> None:
    """Apply one day's snapshot to the stored dimension ``name``."""
    base = wh.dimension_base(name, day)
    current = wh.current(name, base) if base else empty_dimension(wh.spark, spec, snapshot.schema)
    step = apply_day(current, snapshot, spec, day, wh.record(name, base)["max_key"] if base else 0, held)
    wh.write_dimension_day(name, day, spec, current, step)


def daily_load(spark: SparkSession, data_dir: str, warehouse_root: str, run_date=None,
               cvv_salt: str | None = None, feeds_dir: str | None = None, code_lists: bool = False) -> DataFrame:
    """Apply ``run_date`` (default: today) to the warehouse at ``warehouse_root`` and
    report the row count of every dimension and fact after the day. ``feeds_dir`` names
    the folder of the transaction feeds where ``data_dir`` holds entities only,
    as the rows that passed validation do. ``code_lists`` reads the bank's own
    segment, currency, partner and collateral-right lists."""
    day = spark.range(1).select(run_date_of(run_date)).first()[0]
    return DailyLoad(Warehouse(spark, warehouse_root), data_dir, day, cvv_salt, feeds_dir, code_lists).run().report()


def backfill(spark: SparkSession, data_dir: str, warehouse_root: str, days=None,
             cvv_salt: str | None = None) -> DataFrame:
    """Run the daily load for every extract day (or ``days``) in ascending
    order, each committed before the next; report (run_date, table, rows)."""
    wh = Warehouse(spark, warehouse_root)
    days = sorted(as_date(d) for d in days) if days else extract_days(spark, data_dir)
    reports = [DailyLoad(wh, data_dir, day, cvv_salt).run().report().select(F.lit(day).alias("run_date"), "*") for day in days]
    return reduce(DataFrame.unionByName, reports)


def rerun_day(wh: Warehouse, data_dir: str, day: dt.date, cvv_salt: str | None = None) -> None:
    """Build the seven facts of a loaded day again, with all that has arrived since.

    They use the dimension versions that were current after that day. Dimensions and
    other days stay as they are, and readers see the old facts until the new ones are
    complete.
    """
    again = frozenset([*FACTS, FEED_OUTFLOW])
    wh.begin(f"rerun-{day}", again=again, day=day)
    DailyLoad(wh, data_dir, day, cvv_salt).apply(only=set(again))
    wh.commit(day)


def catch_up(wh: Warehouse, data_dir: str, day: dt.date, cvv_salt: str | None = None) -> None:
    """Load a day whose extracts came after later days had been loaded.

    History is taken back to the day before, and the missed day and all later ones are
    applied in order, so keys and dates come out as if nothing had been late. All of
    it becomes visible in one commit. A day that is already there is left alone.
    """
    loaded = wh.days(FACTS[0])
    if day in loaded:
        return
    wh.begin(f"catch-up-{day}", drop_from=day)
    for each in sorted({day, *(d for d in loaded if d > day)}):
        DailyLoad(wh, data_dir, each, cvv_salt).apply()
    wh.commit(day)


def roll_back(wh: Warehouse, day: dt.date) -> None:
    """Take back ``day`` and all later days; doing it twice has the effect of once."""
    # No earlier attempt can have left steps behind, as nothing is written.
    wh.begin(f"roll-back-{day}", drop_from=day)
    wh.commit(day)
