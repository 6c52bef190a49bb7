"""Streaming jobs over landing folders, on rows made up here."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from vaultline.sources.schemas import EXTRACT_SCHEMAS
from vaultline.streaming import transfers as st


def land(spark, table: str, folder: str, rows: list[dict], files: int) -> None:
    """``rows`` in ``files`` files, columns that a row lacks as NULL."""
    schema = EXTRACT_SCHEMAS[table]
    frame = spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)
    frame.repartition(files).write.parquet(folder)


def test_small_files_share_a_batch(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    at = dt.datetime(2026, 3, 2)
    sent = [{"from_account": account, "amount": Decimal(2), "loaded_at": at} for account in ("a", "b", None) for _ in range(8)]
    for batch in (1, 2):
        land(spark, "funds_transfers", f"{landing}/{batch}", sent, files=6)
        st.start_account_outflow(spark, f"{landing}/*", output, checkpoint).awaitTermination()
        assert len([name for name in os.listdir(output) if name.startswith("batch_id=")]) == batch
        totals = {tuple(r) for r in st.read_account_outflow(spark, output).collect()}
        assert totals == {(account, Decimal(16 * batch), 8 * batch) for account in "ab"}


def test_the_first_arrival_counts_in_any_batch(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    row = lambda key, day: {"card_transaction_id": key, "loaded_at": dt.datetime(2026, 3, day), "description": f"{key} on {day}"}
    for batch, rows in enumerate(([row(k, 3) for k in range(9)], [row(k, 2 + k % 3) for k in range(12)]), 1):
        land(spark, "card_transactions", f"{landing}/{batch}", rows, files=4)
        st.start_card_dedup(spark, f"{landing}/*", output, checkpoint).awaitTermination()
        assert len([name for name in os.listdir(output) if name.startswith("batch_id=")]) == batch
    found = {r.card_transaction_id: r.description for r in st.read_card_dedup(spark, output).collect()}
    assert found == {k: f"{k} on {min(2 + k % 3, 3 if k < 9 else 9)}" for k in range(12)}


def test_a_batch_commits_only_its_changes_to_few_partitions(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    caller = spark.newSession()
    caller.conf.set("spark.sql.shuffle.partitions", 100_000)
    assert st.state_partitions(caller) == 4 * spark.sparkContext.defaultParallelism
    for batch, partitions in enumerate((3, 5), 1):  # a restarted stream keeps its first number
        caller.conf.set("spark.sql.shuffle.partitions", partitions)
        land(spark, "card_transactions", f"{landing}/{batch}", [
            {"card_transaction_id": k, "loaded_at": dt.datetime(2026, 3, 4 - batch)} for k in range(20 * batch)], files=2)
        query = st.start_card_dedup(caller, f"{landing}/*", output, checkpoint)
        query.awaitTermination()
        state = query.lastProgress.stateOperators[0]
        assert (state.numShufflePartitions, state.numRowsTotal, state.customMetrics["rocksdbBytesCopied"]) == (3, 20 * batch, 0)
    found = {r.card_transaction_id: r.loaded_at.day for r in st.read_card_dedup(spark, output).collect()}
    assert found == dict.fromkeys(range(40), 2)
