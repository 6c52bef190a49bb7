"""A quality score for documents, learned from labelled ones.

Whole words are hashed into a fixed number of buckets, so every word of any corpus
has a vector and memory stays bounded. Random indexing builds these vectors: each
bucket has a fixed random index vector, and its word vector is the sum of the index
vectors of its neighbours over the whole corpus. A document is
the mean of its word vectors, the mean product of neighbouring ones (high where
words repeat) and its length. A network of two layers, written in numpy, scores
it, and a temperature fitted on rows set aside makes scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import keyed_texts, read_table, text_or_empty, word_hashes
from vaultline.session import materialize

SIZE = 24
BUCKETS = 1 << 16
#: At most so many labelled documents are fetched to fit the network.
TRAINING_ROWS = 20_000
HIDDEN = 32
KEEP_FROM = 0.7


def buckets(text: bytes) -> np.ndarray:
    """The bucket of each word."""
    return (word_hashes(text.split()) % BUCKETS).astype(np.int64)


def index_vectors(seed: int = 0) -> np.ndarray:
    """A random vector of -1, 0 and 1 for each bucket, mostly 0."""
    draws = np.random.default_rng(seed).random((BUCKETS, SIZE))
    return (draws < 1 / 6).astype(np.float32) - (draws > 5 / 6)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The random-indexing vector of each bucket, of length 1, from all documents.

    Each task adds up whole numbers, so the sums do not depend on their order.
    What comes back has at most one row for each possible bucket.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((SIZE, BUCKETS))

        def add(pairs: np.ndarray) -> None:
            pair, times = np.unique(pairs, return_counts=True)
            one, other = np.divmod(pair, BUCKETS)
            for i in range(SIZE):
                total[i] += np.bincount(one, index[other, i] * times, BUCKETS)
                total[i] += np.bincount(other, index[one, i] * times, BUCKETS)

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                words = buckets(text.as_py())
                held.append(words[:-1] * BUCKETS + words[1:])
                size += len(words)
                if size > 2_000_000:
                    add(np.concatenate(held))
                    held, size = [], 0
        if held:
            add(np.concatenate(held))
        seen = np.flatnonzero(np.abs(total).sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(total[i, seen]) for i in range(SIZE))], ["bucket", *names])

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    sums = (texts.mapInArrow(count, "bucket long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    found = sums[names].to_numpy()
    vectors[sums["bucket"].to_numpy(np.int64)] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return vectors


def pool(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One vector for a document, from the buckets of its words."""
    found = np.zeros(2 * SIZE + 1, np.float32)
    if len(words):
        own = vectors[words]
        found[:SIZE] = own.mean(0)
        found[SIZE:-1] = np.einsum("ij,ij->j", own[:-1], own[1:]) / max(1, len(own) - 1)
        found[-1] = np.log1p(len(words)) / 10
    return found


def features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_key`` and ``features`` (array of float) of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # BUCKETS x SIZE numbers, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.stack([pool(buckets(text.as_py()), shared.value) for text in batch.column(2)])
            lists = pa.ListArray.from_arrays(np.arange(len(made) + 1, dtype=np.int32) * made.shape[1], made.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["doc_id", "text_key", "features"])

    return keyed_texts(docs).withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_key long, features array<float>")


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` softens or sharpens scores."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 0, epochs: int = 60) -> Network:
    """Trains on four fifths of the rows and calibrates on the rest.

    Without rows, or with one label only, every score is that label's share
    (a half without rows).
    """
    width = x.shape[1] if x.ndim == 2 else 2 * SIZE + 1
    if len(set(y.tolist())) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))])
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(y))
    aside, rest = order[:len(y) // 5], order[len(y) // 5:]
    net = Network(x[rest].mean(0), x[rest].std(0) + 1e-3,
                  [draw.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())])
    first, second, step = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers], 0
    scaled = (x - net.mean) / net.scale
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(rest), max(1, len(rest) // 128)):
            step += 1
            w1, b1, w2, b2 = net.layers
            hidden = np.tanh(scaled[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [scaled[rows].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum()]
            for i, slope in enumerate(slopes):  # Adam
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                net.layers[i] = net.layers[i] - 0.005 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        logits, truth = net.logits(x[aside]), y[aside] * 2 - 1
        net.temperature = min(np.geomspace(0.25, 8, 40), key=lambda t: np.logaddexp(0, -truth * logits / t).mean())
    return net


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text_key``, ``held_out`` and ``score`` (0 to 1) of each document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad). The network learns
    from up to ``training_rows`` labelled documents that are not held out, drawn
    by a hash of their id. Rows without an id or a label teach nothing; an id
    labelled twice counts as good only if all its labels do. Empty texts have a
    score too.
    """
    known = materialize(features(docs, word_vectors(docs)), "features")
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    taught = (known.where(~held_out()).join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text_key")
              .select("features", "quality").limit(training_rows).toPandas())
    x = np.array(taught["features"].tolist(), np.float64).reshape(len(taught), 2 * SIZE + 1)
    net = fit(x, taught["quality"].to_numpy(np.float64))

    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(net.score(np.stack(rows.to_list()).astype(np.float64)))

    return known.select("doc_id", "text_key", held_out().alias("held_out"), F.pandas_udf(score, "double")("features").alias("score"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; from 0.7 it counts as good."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score below 0.7.

    NULL and empty texts have a score like any other. Without a good and a bad labelled
    document there is nothing to learn from, and all documents stay.
    """
    if labels.where("quality is not null").select("quality").distinct().count() < 2:
        return docs
    bad = (score_quality(docs, labels).where(F.col("score") < KEEP_FROM)
           .select(F.col("doc_id").alias("_bad_id"), F.col("text_key").alias("_bad_key")))
    return docs.join(bad, F.col("doc_id").cast("long").eqNullSafe(F.col("_bad_id"))
                     & (F.xxhash64(text_or_empty()) == F.col("_bad_key")), "left_anti")
