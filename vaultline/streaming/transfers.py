"""Streaming versions of the transfer jobs.

Each job reads a landing folder of Parquet files as a stream (files are
taken in arrival order, ``max_bytes`` per micro-batch), keeps its progress
and any state in a checkpoint folder, and can be stopped and started again
at any point: a restarted query resumes after the last committed batch, so
no row is lost or counted twice. Every batch commits all partitions of the
state, so batches are measured by size: many small files take no more of them
than a few large ones. The state has a few partitions for each core, and a
batch commits only what it changed in them.

* ``start_transfer_fact`` appends qualifying transfers to the fact table,
  partitioned by booking day, whenever they arrive. The file sink's own log
  makes each batch land exactly once; no watermark drops late rows.
* ``start_card_dedup`` keeps the first arrival of every card transaction. The
  earliest row per transaction id is a streaming aggregation whose state is
  checkpointed; each batch's updated ids are written under their batch id.
* ``start_account_outflow`` keeps running outgoing totals per account the
  same way.

State is kept in RocksDB, so it may outgrow the executors' memory.
``foreachBatch`` outputs are written to ``batch_id=<n>`` folders with
overwrite, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.operators.merge import earliest_by_key, latest_by_key
from vaultline.plans.facts import FUNDS_TRANSFER_COLUMNS
from vaultline.sources.schemas import EXTRACT_SCHEMAS


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_partitions(spark: SparkSession) -> int:
    """The number of state partitions of a new stream; a restarted one keeps those it has."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def read_feed_stream(spark: SparkSession, landing: str, table: str, max_bytes: int = 1 << 29) -> DataFrame:
    """A landing folder of Parquet files of ``table`` as a stream."""
    own = spark.newSession()  # the caller's other streams keep their state store
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", True)
    own.conf.set("spark.sql.shuffle.partitions", state_partitions(spark))
    return (
        own.readStream.schema(EXTRACT_SCHEMAS[table])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(landing)
    )


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def transfer_fact_rows(stream: DataFrame) -> DataFrame:
    """Stream rows of the transfer fact, stamped with their booking day."""
    return stream.where(
        F.col("service_type").isNotNull() & F.col("service_name").isNotNull()
        & F.col("channel").isNotNull() & F.col("service_detail").isNotNull()
    ).select(F.to_date("booking_date").alias("dtf_day_id"), *FUNDS_TRANSFER_COLUMNS)


def start_transfer_fact(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        once: bool = True, max_bytes: int = 1 << 29) -> StreamingQuery:
    rows = transfer_fact_rows(read_feed_stream(spark, landing, "funds_transfers", max_bytes))
    writer = rows.writeStream.format("parquet").partitionBy("dtf_day_id").option("path", output)
    return _start(writer.outputMode("append"), checkpoint, once)


def read_transfer_fact(spark: SparkSession, output: str) -> DataFrame:
    cols = ["dtf_day_id", *FUNDS_TRANSFER_COLUMNS]
    return spark.read.parquet(output).select(*cols)


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def start_card_dedup(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     once: bool = True, max_bytes: int = 1 << 29) -> StreamingQuery:
    stream = read_feed_stream(spark, landing, "card_transactions", max_bytes)
    cols = stream.columns
    others = [c for c in cols if c != "card_transaction_id"]
    first = stream.groupBy("card_transaction_id").agg(
        F.min(F.struct(F.col("loaded_at").alias("_ord"), *[F.col(c) for c in others])).alias("_row"))
    rows = first.select("card_transaction_id", *[F.col(f"_row.{c}").alias(c) for c in others])
    writer = rows.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
    return _start(writer, checkpoint, once)


def read_card_dedup(spark: SparkSession, output: str) -> DataFrame:
    cols = EXTRACT_SCHEMAS["card_transactions"].fieldNames()
    return earliest_by_key(spark.read.parquet(output).select(*cols), "card_transaction_id", "loaded_at")


def start_account_outflow(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          once: bool = True, max_bytes: int = 1 << 29) -> StreamingQuery:
    stream = read_feed_stream(spark, landing, "funds_transfers", max_bytes)
    totals = (
        stream.where(F.col("from_account").isNotNull()).groupBy("from_account")
        .agg(F.sum("amount").cast("decimal(30,2)").alias("outflow"),
             F.count(F.lit(1)).alias("transfers"))
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
    return _start(writer, checkpoint, once)


def read_account_outflow(spark: SparkSession, output: str) -> DataFrame:
    """The latest running total of every account (the one of its last batch)."""
    latest = latest_by_key(spark.read.parquet(output), "from_account", "batch_id")
    return latest.select("from_account", "outflow", F.col("transfers").cast("long"))
