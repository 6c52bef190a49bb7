"""The stored warehouse: data folders that never change, and a log that says which count.

Layout under one root (any Hadoop file system URI)::

    <layer>/<table>/<day>/<load>/    what one load wrote for one table and business day
    _commits/<number>.json           one file for each committed load
    _steps/<number>-<purpose>/       finished tables of a load that is not committed yet

Every write goes to a folder of its own. It becomes visible when the load it belongs
to is committed: one file that lists the load's tables with their folders, row counts
and schemas. A rerun thus replaces a day by pointing to new folders, and until then, or
if it fails, readers see the old ones. A load that stopped part-way goes on from its
finished tables. Commit files are never changed, so the log also tells what each
earlier load left behind.

A dimension load writes the versions that its day opened and those that it closed,
and nothing on a day without changes. The open versions are written out in full again
once the changes since then outnumber them, which keeps reads short. The dimension as
it stood after day ``v`` is every version closed up to ``v``, and every version opened
since the last full write up to ``v`` that has not been closed since.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.operators.scd2 import END, FLAG, Scd2Spec, Scd2Step
from vaultline.session import read_texts, write_text

Key = tuple[str, dt.date]


class OutOfOrderError(RuntimeError):
    """A day applied to a dimension that already holds a later day."""


def _day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


class Warehouse:
    """Stored staging, dimension and fact tables of one warehouse root.

    Between ``begin`` and ``commit`` this object also sees what the open load wrote.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None
        self._steps: dict[Key, dict] = {}
        self._hidden = lambda table, day: False
        self._drop_from: dt.date | None = None
        self._purpose = "load"
        self._records: dict[Key, dict] | None = None
        self._lock = threading.RLock()

    # -- commit log ----------------------------------------------------
    def log(self) -> list[dict]:
        """All commits, oldest first; read once, then kept."""
        with self._lock:
            if self._log is None:
                self._log = [json.loads(text) for text in read_texts(self.spark, f"{self.root}/_commits")]
            return self._log

    def _committed(self, upto: int | None = None) -> dict[Key, dict]:
        """The record of each table and day as of commit ``upto`` (default: the last)."""
        records: dict[Key, dict] = {}
        for commit in self.log()[:upto]:
            start = _day(commit["drop_from"])
            if start:
                records = {key: r for key, r in records.items() if key[1] < start}
            records |= {(r["table_name"], _day(r["load_day"])): r for r in commit["tables"]}
        return records

    def records(self) -> dict[Key, dict]:
        """What is visible now: one record for each table and day."""
        with self._lock:
            if self._records is None:
                self._records = {k: r for k, r in self._committed().items() if not self._hidden(*k)} | self._steps
            return dict(self._records)

    def begin(self, purpose: str = "load", again: frozenset[str] = frozenset(), day: dt.date | None = None,
              drop_from: dt.date | None = None) -> None:
        """Open a load on top of the last commit.

        The tables ``again`` of ``day``, and every table from day ``drop_from`` on, count as
        not yet written. A load of the same ``purpose`` that stopped before its commit is
        taken up where it stopped.
        """
        with self._lock:
            self._purpose, self._drop_from = purpose, drop_from
            self._hidden = lambda table, at: (table in again and at == day) or (drop_from is not None and at >= drop_from)
            done = (json.loads(text) for text in read_texts(self.spark, self._steps_folder()))
            self._steps = {(r["table_name"], _day(r["load_day"])): r for r in done}
            self._records = None

    def _steps_folder(self) -> str:
        return f"{self.root}/_steps/{len(self.log()):08d}-{self._purpose}"

    def _finish(self, table: str, layer: str, day: dt.date, path: str | None, rows: int, schema: StructType, **more) -> None:
        """Note a written table as a finished step of the open load."""
        record = {"table_name": table, "layer": layer, "load_day": day.isoformat(), "path": path,
                  "row_count": int(rows), "schema_json": schema.json(), **more}
        write_text(self.spark, f"{self._steps_folder()}/{table}@{day}.json", json.dumps(record))
        with self._lock:
            self._steps[table, day] = record
            self._records = None

    def commit(self, run_date: dt.date) -> None:
        """Make the open load visible to everyone. Without any change nothing is logged.

        If another load was committed meanwhile, this one fails and leaves no trace.
        """
        with self._lock:
            if self._steps or (self._drop_from and any(d >= self._drop_from for _, d in self._committed())):
                last = self.log()[-1]["committed_at"] if self.log() else ""
                now = dt.datetime.now(dt.timezone.utc)
                if last and now <= dt.datetime.fromisoformat(last):
                    now = dt.datetime.fromisoformat(last) + dt.timedelta(microseconds=1)
                commit = {"commit_id": len(self.log()) + 1, "committed_at": now.isoformat(), "run_date": run_date.isoformat(),
                          "drop_from": self._drop_from and self._drop_from.isoformat(), "tables": list(self._steps.values())}
                write_text(self.spark, f"{self.root}/_commits/{commit['commit_id']:08d}.json", json.dumps(commit), replace=False)
                self.log().append(commit)
            self._steps, self._drop_from, self._hidden, self._records = {}, None, lambda table, day: False, None

    def history(self) -> DataFrame:
        """One row for each commit and each dimension and fact it left behind.

        ``row_count`` is a dimension's number of versions and a fact's rows of the day loaded.
        """
        rows = []
        for commit in self.log():
            day = _day(commit["run_date"])
            latest: dict[str, tuple[dt.date, dict]] = {}
            for (table, at), record in self._committed(commit["commit_id"]).items():
                wanted = record["layer"] == "dimension" or (record["layer"] == "fact" and at == day)
                if wanted and (table not in latest or at > latest[table][0]):
                    latest[table] = at, record
            micros = int(dt.datetime.fromisoformat(commit["committed_at"]).timestamp() * 1_000_000)
            rows += [(commit["commit_id"], micros, day, table, r["row_count"]) for table, (_, r) in sorted(latest.items())]
        return self.spark.createDataFrame(rows, "commit_id long, at long, run_date date, table_name string, row_count long").select(
            "commit_id", F.timestamp_micros("at").alias("committed_at"), "run_date", "table_name", "row_count")

    # -- what is there ---------------------------------------------------
    def has(self, table: str, day: dt.date) -> bool:
        return (table, day) in self.records()

    def days(self, table: str, upto: dt.date | None = None) -> list[dt.date]:
        return sorted(d for t, d in self.records() if t == table and (upto is None or d <= upto))

    def record(self, table: str, day: dt.date) -> dict:
        return self.records()[table, day]

    def _new_folder(self, layer: str, table: str, day: dt.date) -> str:
        return f"{self.root}/{layer}/{table}/{day}/{uuid.uuid4().hex[:12]}"

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- tables written whole for each day: staging, checks, facts ---------
    def write_day(self, layer: str, table: str, day: dt.date, df: DataFrame, **more) -> None:
        """Store the rows of ``table`` for one day; they replace earlier ones once committed."""
        path = self._new_folder(layer, table, day)
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()  # from the files' footers
        self._finish(table, layer, day, path, rows, df.schema, **more)

    def read_day(self, table: str, day: dt.date | None = None) -> DataFrame:
        """The rows of one day, or of all days."""
        days = [d for d in self.days(table) if day is None or d == day]
        if not days:
            raise LookupError(f"{table} has no committed day {day or ''}")
        schema = StructType.fromJson(json.loads(self.record(table, days[-1])["schema_json"]))
        return self._read([self.record(table, d)["path"] for d in days], schema)

    def read_parts(self, table: str, day: dt.date, column: str) -> DataFrame:
        """A table that grows by loads: this day's part, and earlier parts up to the day
        of ``column`` to which each was complete when a later part began."""
        record = self.record(table, day)
        schema = StructType.fromJson(json.loads(record["schema_json"]))
        parts = [self._read([path], schema).where(F.col(column) <= F.lit(_day(upto))) for path, upto in record["parts"]]
        return reduce(DataFrame.unionByName, parts, self._read([record["path"]], schema))

    # -- dimensions ------------------------------------------------------
    def dimension_base(self, table: str, day: dt.date) -> dt.date | None:
        """The last day before ``day`` in the dimension; error if it holds a later one."""
        days = self.days(table)
        if days and days[-1] > day:
            raise OutOfOrderError(f"{table} already holds {days[-1]}; cannot apply {day}")
        return days[-1] if days else None

    def write_dimension_day(self, table: str, day: dt.date, spec: Scd2Spec, current: DataFrame, step: Scd2Step) -> None:
        """Store the versions that ``day`` closed and opened.

        ``current`` holds the open versions before the day.
        """
        base = self.dimension_base(table, day)
        before = self.record(table, base) if base else {"row_count": 0, "open": 0, "changes": 0}
        still_open = before["open"] - step.closed + step.opened
        changes = before["changes"] + step.closed + step.opened
        full = base is None or changes > still_open
        opened = step.opened_rows.unionByName(step.carried(current, spec)) if full and base else step.opened_rows
        parts = ([step.closed_rows] if step.closed else []) + ([opened] if (still_open if full else step.opened) else [])
        path = self._new_folder("dimension", table, day) if parts else None
        if parts:
            reduce(DataFrame.unionByName, parts).select(*spec.columns).write.partitionBy(FLAG).parquet(path)
        self._finish(table, "dimension", day, path, before["row_count"] + step.opened, step.opened_rows.select(*spec.columns).schema,
                     max_key=step.max_key, open=still_open, changes=0 if full else changes, full=full, written=step.closed + step.opened,
                     has_closed=step.closed > 0, has_opened=bool(parts) and (still_open if full else step.opened) > 0)

    def _versions(self, table: str, as_of: dt.date | None) -> tuple[DataFrame, DataFrame]:
        """The closed and the open versions after day ``as_of``."""
        records = [self.record(table, d) for d in self.days(table, as_of)]
        if not records:
            raise LookupError(f"dimension {table} has no committed day up to {as_of}")
        schema = StructType.fromJson(json.loads(records[-1]["schema_json"]))
        stored = StructType([f for f in schema.fields if f.name != FLAG])
        since = max(i for i, r in enumerate(records) if r["full"])
        paths = lambda some, flag, has: [f"{r['path']}/{FLAG}={flag}" for r in some if r[has]]
        flagged = lambda rows, flag: rows.withColumn(FLAG, F.lit(flag)).select(*schema.fieldNames())
        closed = self._read(paths(records, "N", "has_closed"), stored)
        opened = self._read(paths(records[since:], "Y", "has_opened"), stored)
        gone = paths(records[since + 1:], "N", "has_closed")
        if gone:
            key = schema.fieldNames()[0]
            opened = opened.join(self._read(gone, stored).select(key), key, "left_anti")
        return flagged(closed, "N"), flagged(opened, "Y")

    def dimension(self, table: str, as_of: dt.date | None = None) -> DataFrame:
        """All versions of a dimension as it stood after day ``as_of`` (default: the last)."""
        closed, opened = self._versions(table, as_of)
        return closed.unionByName(opened)

    def current(self, table: str, as_of: dt.date | None = None) -> DataFrame:
        """The open versions of a dimension after day ``as_of``."""
        return self._versions(table, as_of)[1]
