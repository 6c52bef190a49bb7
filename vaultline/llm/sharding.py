"""Shards of near-equal size by a k-d tree over the documents' metadata.

The tree begins with all documents. Every node is cut along the dimension in
which its documents spread most, at the weighted median (or at the share that
its number of shards asks for), until each leaf is one shard. Documents with
alike metadata thus end up together. The cuts are exact: rows are ordered by
range over the cluster, each part adds up its own sizes, and only these sums, one
for each part and node, are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import read_table, text_or_empty
from vaultline.llm.running import running
from vaultline.operators.keys import number_rows
from vaultline.session import materialize

DIMENSIONS = ("source", "lang", "n_chars")
#: Bytes that a document takes beside its text.
ROW_BYTES = 8


def with_coordinate(docs: DataFrame, name: str, axis: str) -> DataFrame:
    """``docs`` with ``axis``, a number that orders rows as column ``name`` does.

    Strings get their rank among the different values, so it does not matter how
    far into the text they differ. NULL comes first.
    """
    if docs.schema[name].dataType.typeName() != "string":
        return docs.withColumn(axis, F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
    values = docs.select(F.col(name).alias("_value")).where("_value is not null").distinct()
    ranks = number_rows(values, ["_value"], "_rank").frame
    return (docs.join(ranks, docs[name] == ranks["_value"], "left")
            .withColumn(axis, F.coalesce(F.col("_rank").cast("double"), F.lit(0.0))).drop("_value", "_rank"))


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    Give the number of shards, or the bytes that one should hold. ``size`` is the
    UTF-8 length of the text (NULL: none) plus 8. Shards differ in bytes by about
    one document; ``slot`` counts the documents of a shard from 0 without gaps.
    Equal metadata is ordered by text and id, so copies stay close together but a
    large group of them is split as others are. Dimensions that ``docs`` lacks
    are left out, and NULL comes first. Fewer documents than shards leave some
    shards empty; an empty table gives no rows.
    """
    used = [name for name in dimensions if name in docs.columns]
    text = text_or_empty().cast("binary")
    # Texts are read once and stay behind; what follows moves only numbers and metadata.
    rows = materialize(docs.select(
        F.lit(0).cast("long").alias("node"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *(F.col(name).alias(f"_meta{i}") for i, name in enumerate(used))), "kd-metadata")
    for i in range(len(used)):
        rows = with_coordinate(rows, f"_meta{i}", f"_axis{i}")
    axes = F.array(*(F.col(f"_axis{i}") for i in range(len(used))), F.col("text_crc32").cast("double"))
    rows = materialize(rows.select("node", "doc_id", "size", "text_crc32", axes.alias("axes")), "kd-rows")
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))

    # The tree's open nodes: first shard and number of shards. It has one leaf a shard.
    spread = F.array(*(F.max(F.col("axes")[i]) - F.min(F.col("axes")[i]) for i in range(len(used))), F.lit(0.0))
    whole = rows.agg(spread.alias("spread")).first()["spread"]
    open_nodes = {0: shards}
    while any(n > 1 for n in open_nodes.values()):
        found = rows.groupBy("node").agg(spread.alias("spread"), F.sum("size").alias("bytes")).collect()
        plan = []
        for node, spreads, total in found:
            n = open_nodes[node]
            shares = [x / w if w else 0.0 for x, w in zip(spreads, whole, strict=True)]
            # Without any spread the text's checksum, the last axis, decides.
            plan.append((node, shares.index(max(shares)) if max(shares) > 0 else len(used), n // 2, total * (n // 2) / n))
        if not plan:
            break
        cuts = F.broadcast(rows.sparkSession.createDataFrame(plan, "node long, axis int, left_shards long, left_bytes double"))
        placed = rows.join(cuts, "node").withColumn("along", F.col("axes")[F.col("axis")])
        goes_left = F.col("before") + F.col("size") / 2 < F.col("left_bytes")
        rows = running(placed, "node", ["along", "text_crc32", "doc_id"], "size", "before").select(
            F.when(goes_left | (F.col("left_shards") == 0), F.col("node"))
            .otherwise(F.col("node") + F.col("left_shards")).alias("node"), "doc_id", "size", "text_crc32", "axes")
        rows = materialize(rows, "kd-level")
        open_nodes = {at: size for node, n in open_nodes.items()
                      for at, size in (((node, n // 2), (node + n // 2, n - n // 2)) if n > 1 else ((node, n),))}
    numbered = running(rows.select("node", "doc_id", "size", "text_crc32", F.lit(1).cast("long").alias("one")),
                              "node", ["doc_id", "text_crc32"], "one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"),
                           "slot")


def shard_report(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its slot there, with shards of near-equal bytes."""
    return kd_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
