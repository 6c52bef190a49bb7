"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within two bits of each other are linked. Their 64 bits are laid
out as a ring of three segments. By the pigeonring principle, a pair within two
bits has a segment from which every chain of consecutive segments stays within
its share of the two bits: no difference in the first, at most one in the first
two, at most two in all three. At most one difference in the second segment
leaves one of its halves equal, so the first segment and half of the second
(about 32 bits) make the join key.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import keyed_texts, read_table, text_or_empty
from vaultline.llm.components import connected_components
from vaultline.session import materialize

MAX_DISTANCE = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Lowest bit and width of each segment of the ring.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: A key shared by more fingerprints than this is linked without comparing pairs.
CROWDED = 32


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _mask(low: int, width: int) -> int:
    return ((1 << width) - 1) << low


def _ring_keys() -> list[tuple[int, int]]:
    """For each join key: its bits, and the bits of its first two segments."""
    keys = []
    for i, (low, width) in enumerate(SEGMENTS):
        after, wide = SEGMENTS[(i + 1) % len(SEGMENTS)]
        half = wide // 2
        for part in (_mask(after, half), _mask(after + half, wide - half)):
            keys.append((_mask(low, width) | part, _mask(low, width) | _mask(after, wide)))
    return keys


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    Words are split at ASCII white space, A-Z in lower case. Each bit is the
    majority over the XXH64 hashes of all shingles, repeats included. A text
    with fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    n, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        block = np.fromiter(islice(hashes, 1 << 16), np.uint64, min(n - start, 1 << 16))
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (long) of each row."""
    def run(batches):
        for batch in batches:
            made = [simhash(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made, pa.int64())],
                                             ["doc_id", "text_key", "fingerprint"])

    rows = keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _differing(a: str, b: str, mask: int | None = None) -> Column:
    bits = F.col(a).bitwiseXOR(F.col(b))
    return F.bit_count(bits if mask is None else bits.bitwiseAND(F.lit(_signed(mask))))


def links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column
    ``fingerprint``) within two bits, directly or through a common neighbour.

    Fingerprints that share a key with few others are compared pair by pair. In
    a crowded key each fingerprint instead names itself and all values one bit
    away (outside the key): two fingerprints are within two bits exactly when
    they name a common value. So work grows with the number of fingerprints,
    not with its square, and no link is lost.
    """
    keys = _ring_keys()
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for i, (mask, _) in enumerate(keys)))).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("slot", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = materialize(keyed.join(shared, ["slot", "bits"]), "simhash-keys")

    few = met.where(F.col("members") <= CROWDED)
    chain = F.lit(False)
    for i, (_, two) in enumerate(keys):
        chain |= (F.col("slot") == i) & (_differing("a", "b", two) <= 2 * MAX_DISTANCE // len(SEGMENTS))
    pairs = (few.select("slot", "bits", F.col("fingerprint").alias("a"))
             .join(few.select("slot", "bits", F.col("fingerprint").alias("b")), ["slot", "bits"])
             .where((F.col("a") < F.col("b")) & chain & (_differing("a", "b") <= MAX_DISTANCE))
             .select("a", "b"))

    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)).cast("long") for i in range(64)))
    named = (met.where(F.col("members") > CROWDED)
             .select("slot", "bits", "fingerprint", F.explode(flips).alias("flip"))
             .where(F.element_at(F.array(*(F.lit(_signed(mask)).cast("long") for mask, _ in keys)), F.col("slot") + 1)
                    .bitwiseAND(F.col("flip")) == 0)
             .groupBy("slot", "bits", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
             # At most one member for each free bit and the value itself.
             .agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
             .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b"))
    return pairs.union(named).distinct()


def _classes(docs: DataFrame, shingle_words: int) -> DataFrame:
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    parts = connected_components(links(distinct))
    rooted = (distinct.join(parts, distinct["fingerprint"] == parts["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each document.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    Equal texts have equal fingerprints and so one component, as have all
    documents without words. Rows with a NULL id keep it and do not lend it to
    their component. An empty table gives no rows.
    """
    return _classes(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate class."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the
    smallest id. Exact repeats of its row go too. Rows without an id stay, as
    nothing could name them."""
    key = [F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())]
    first = (_classes(docs, shingle_words).where("doc_id = component_id")
             .groupBy("root", "doc_id").agg(F.min("text_key").alias("_kept_key"))
             .select(F.col("doc_id").alias("_kept_id"), "_kept_key").distinct())
    named = docs.where("doc_id is not null").withColumns({"_kept_id": key[0], "_kept_key": key[1]})
    kept = named.join(first, ["_kept_id", "_kept_key"], "left_semi").dropDuplicates(["_kept_id", "_kept_key"])
    return kept.drop("_kept_id", "_kept_key").unionByName(docs.where("doc_id is null"))
