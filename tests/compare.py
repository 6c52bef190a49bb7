"""Bag comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

from collections import Counter

import duckdb

from vaultline.sources.schemas import CODE_LIST_SCHEMAS, EXTRACT_SCHEMAS


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*EXTRACT_SCHEMAS, *CODE_LIST_SCHEMAS):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(actual, expected, limit: int = 5) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    a, e = Counter(a_rows), Counter(e_rows)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(a_rows)} rows vs {len(e_rows)} expected; "
        f"missing {list(missing.items())[:limit]}; unexpected {list(extra.items())[:limit]}"
    )
