"""A stored table with one row for each key, kept up to date by upserts.

An upsert writes the rows that it brings and leaves all earlier files as they are, so
its cost follows the batch and not the table. A table is thus a few parts, and the
newest part that holds a key gives its row. Parts are written together once the newer
ones hold more than half as many rows as the one before, so their number grows with the
logarithm of the table's size, and so does the number of times that a row is written.

All parts are dealt by key into the same number of buckets. Rows are thus shuffled once,
when they arrive; finding stored keys, writing parts together and reading the table
take place within each bucket, by merge joins, which send no keys through the driver.

Layout under one root (any Hadoop file system URI)::

    parts/<part>/             rows of one upsert, or of several written together
    _commits/<number>.json    the parts that make up the table after this upsert

A commit file is written last and never changed: an upsert that fails leaves the table
as it was, earlier states stay readable, and of two upserts at once one fails.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultline.operators.merge import latest_by_key
from vaultline.session import list_folder, read_texts, remove_own_folder, write_text


class RepeatedKeyError(ValueError):
    """Several rows of one upsert share a key, so none of them is the right one."""


class KeyedTable:
    """The table under ``root``, with ``key`` as its key.

    With ``newest_by`` the row with the greatest value in that column counts, whatever
    the order of the upserts; of equal ones the stored row stays. A repeated batch then
    changes nothing. Without it the last upsert counts, and its keys must be unique.
    Rows with a NULL key match nothing and are all kept.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, newest_by: str | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.newest_by = key, newest_by

    def version(self) -> int:
        """The number of the last commit; 0 for a new table."""
        names = list_folder(self.spark, f"{self.root}/_commits")
        return max((int(name[:-5]) for name in names if name.endswith(".json") and name[0].isdigit()), default=0)

    def parts(self, version: int | None = None) -> list[dict]:
        """``path`` and ``rows`` of each part of the table, oldest first."""
        version = self.version() if version is None else version
        if version == 0:
            return []
        texts = read_texts(self.spark, f"{self.root}/_commits", f"{version:08d}.json")
        if not texts:
            raise LookupError(f"{self.root} has no commit {version}")
        return json.loads(texts[0])["parts"]

    def read(self, version: int | None = None) -> DataFrame:
        """The table after its last commit, or after commit ``version``."""
        return self._rows(self.parts(version), self.schema.fieldNames())

    def upsert(self, source: DataFrame, keep: tuple[str, ...] = ()) -> int:
        """Update the rows whose keys ``source`` holds and insert the new ones; returns the version.

        Every column is taken from ``source``, NULLs included, but for those in ``keep``,
        which hold on to what a stored row has.
        """
        version, columns = self.version(), self.schema.fieldNames()
        parts = self.parts(version)
        rows = source.select(*columns)
        buckets = parts[0]["buckets"] if parts else self._new_buckets()
        keyed, unkeyed = rows.where(F.col(self.key).isNotNull()), rows.where(F.col(self.key).isNull())
        keyed = keyed.repartition(buckets, self.key)
        if self.newest_by:
            keyed = latest_by_key(keyed, self.key, self.newest_by, sorted_by_key=True)
        if parts and (self.newest_by or keep):
            keyed = self._against_stored(keyed, parts, keep)
        part = self._write(keyed.unionByName(unkeyed), buckets)
        if not self.newest_by:
            self._require_unique(part)
        if not part["rows"]:
            return version
        together = self._written_together([*parts, part])
        write_text(self.spark, f"{self.root}/_commits/{version + 1:08d}.json", json.dumps({"parts": together}), replace=False)
        if part not in together:  # no commit ever named it
            remove_own_folder(self.spark, part["path"])
        return version + 1

    def _new_buckets(self) -> int:
        """The number of buckets of a new table: a few for each core, so that small batches stay cheap."""
        return min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 4 * self.spark.sparkContext.defaultParallelism)

    def _read_part(self, part: dict) -> DataFrame:
        """The rows of a part, which Spark knows to be in buckets.

        It learns that from a catalog entry only, which is gone again before this returns.
        """
        name, columns = f"keyed_{uuid.uuid4().hex}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) "
                       f"INTO {part['buckets']} BUCKETS LOCATION '{part['path']}'")
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # leaves the files

    def _rows(self, parts: list[dict], columns: list[str]) -> DataFrame:
        """The given columns of the rows that count: those of each part whose keys no newer part holds."""
        if not parts:
            return self.spark.createDataFrame([], self.schema).select(*columns)
        older = []
        for i, part in enumerate(parts):
            rows = self._read_part(part).select(*columns)
            for newer in parts[i + 1:]:
                rows = rows.join(self._read_part(newer).select(self.key).hint("merge"), self.key, "left_anti")
            older.append(rows.select(*columns))
        return reduce(DataFrame.unionByName, older)

    def _against_stored(self, rows: DataFrame, parts: list[dict], keep: tuple[str, ...]) -> DataFrame:
        """``rows`` without those older than the stored ones, and with the columns to keep.

        Reads only the key and the columns needed of what is stored.
        """
        wanted = list(dict.fromkeys([*keep, *([self.newest_by] if self.newest_by else [])]))
        both = rows
        for i, part in enumerate(parts):
            stored = self._read_part(part).where(F.col(self.key).isNotNull()).select(
                F.col(self.key).alias(f"_key_{i}"), *[F.col(c).alias(f"_stored_{i}_{c}") for c in wanted])
            both = both.join(stored.hint("merge"), F.col(self.key) == F.col(f"_key_{i}"), "left")
        holds = [F.col(f"_key_{i}").isNotNull() for i in range(len(parts))]
        known = reduce(Column.__or__, holds)

        def newest(column: str, otherwise: Column) -> Column:
            """``column`` as the newest part that holds the key has it."""
            return reduce(lambda older, i: F.when(holds[i], F.col(f"_stored_{i}_{column}")).otherwise(older), range(len(parts)), otherwise)

        if self.newest_by:
            given, before = F.col(self.newest_by), newest(self.newest_by, F.lit(None))
            both = both.where(~known | (given.isNotNull() & (before.isNull() | (given > before))))
        return both.select(*[newest(c, F.col(c)).alias(c) if c in keep else F.col(c) for c in self.schema.fieldNames()])

    def _write(self, rows: DataFrame, buckets: int) -> dict:
        path, name = f"{self.root}/parts/{uuid.uuid4().hex[:12]}", f"keyed_{uuid.uuid4().hex}"
        rows.write.format("parquet").bucketBy(buckets, self.key).option("path", path).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # leaves the files
        count = self.spark.read.schema(self.schema).parquet(path).count()  # from the files' footers
        return {"path": path, "rows": count, "buckets": buckets}

    def _require_unique(self, part: dict) -> None:
        counts = self._read_part(part).where(F.col(self.key).isNotNull()).groupBy(self.key).count()
        repeated = counts.where("count > 1").select(self.key).head(1)
        if repeated:
            remove_own_folder(self.spark, part["path"])
            raise RepeatedKeyError(f"several rows have {self.key} = {repeated[0][0]!r}")

    def _written_together(self, parts: list[dict]) -> list[dict]:
        """The same rows with the newest parts in one, where they outgrow those before."""
        start, rows = len(parts) - 1, parts[-1]["rows"]
        while start and parts[start - 1]["rows"] < 2 * rows:
            start -= 1
            rows += parts[start]["rows"]
        newest = parts[start:]
        return parts if len(newest) == 1 else [*parts[:start], self._write(self._rows(newest, self.schema.fieldNames()), newest[0]["buckets"])]
