"""Removal of long passages that occur more than once, by sorted windows of words.

A window is a fixed number of words from any position on, held as the hashes of its
two halves. Windows are dealt out by range in the order of these hashes, in parts of
about equal size, and sorted, so equal windows are neighbours. A longer repeat is a
row of repeated windows, so one length is enough.

Most windows need not travel. The smallest hash of seven consecutive words in a
window (its anchor) depends on the window's words only, so equal windows have
equal anchors. Only windows whose anchor occurs twice in the corpus are sorted;
about one word in fifteen is an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import keyed_texts, per_row, read_table, run_hashes, same_row, word_hashes
from vaultline.session import materialize

WINDOW_WORDS = 35
#: Words that are hashed for an anchor.
ANCHOR_WORDS = 7


def _extreme(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``length`` neighbouring values."""
    size = 1
    while size * 2 <= length:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (length - size)], values[length - size:])


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and the anchors once for each place they stand."""
    grams = run_hashes(words, ANCHOR_WORDS)
    span = window - ANCHOR_WORDS + 1
    if len(grams) < span:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    least = _extreme(grams, span, np.minimum)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return least, grams[_extreme(padded, span, np.maximum) == grams]


def _repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """For each row the anchors that occur at two places or more in all texts."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("anchor", pa.int64()), ("places", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys, found, places = [], [], [], []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values, times = np.unique(window_anchors(word_hashes(text.split()), window)[1], return_counts=True)
                docs += [doc] * len(values)
                keys.append(np.full(len(values), key))
                found.append(values)
                places.append(times)
            yield pa.RecordBatch.from_arrays([
                pa.array(docs, pa.int64()), pa.array(np.concatenate(keys)),
                pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32))],
                schema=schema)

    anchors = materialize(texts.mapInArrow(run, "doc_id long, text_key long, anchor long, places int"), "anchors")
    twice = anchors.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    return (anchors.join(twice, "anchor").groupBy("doc_id", "text_key")
            .agg(F.collect_set("anchor").alias("anchors")))


def _suffixes(window: int):
    """Emits the candidate suffixes of a batch: the row they start in, the word
    they start at, and hashes of the window's first and second half.

    Suffixes that are equal within the batch are sent once, marked as ``many``:
    this bounds what a much-copied passage sends, however often it occurs.
    """
    schema = pa.schema([("head", pa.int64()), ("tail", pa.int64()), ("doc_id", pa.int64()),
                        ("text_key", pa.int64()), ("start", pa.int32()), ("many", pa.bool_())])
    half = window // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, chains = [], [], []
            for i in range(batch.num_rows):
                words = word_hashes(batch.column(2)[i].as_py().split())
                at = candidate_starts(words, batch.column(3)[i].values.to_numpy(), window)
                rows.append(np.full(len(at), i))
                starts.append(at)
                chains.append(np.stack([run_hashes(words, half)[at], run_hashes(words[half:], window - half)[at]], 1))
            if not rows:
                continue
            row, start, chain = np.concatenate(rows), np.concatenate(starts), np.concatenate(chains)
            order = np.lexsort((chain[:, 1], chain[:, 0]))
            new = np.ones(len(order), bool)
            new[1:] = (chain[order[1:]] != chain[order[:-1]]).any(1)
            first = np.flatnonzero(new)
            many = np.diff(np.append(first, len(order))) > 1
            one = order[first]
            source = pa.array(row[one])
            yield pa.RecordBatch.from_arrays([
                pa.array(chain[one, 0].view(np.int64)), pa.array(chain[one, 1].view(np.int64)),
                batch.column(0).take(source), batch.column(1).take(source),
                pa.array(start[one].astype(np.int32)), pa.array(many)], schema=schema)

    return run


def candidate_starts(words: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    """The windows of a text whose anchor is among the repeated ones."""
    least, _ = window_anchors(words, window)
    return np.flatnonzero(np.isin(least, anchors.view(np.uint64)))


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks a group in suffix order and emits the suffixes that hang alone:
    those below no internal node as deep as a window."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        head, tail = table["head"].to_numpy(), table["tail"].to_numpy()
        same = (head[1:] == head[:-1]) & (tail[1:] == tail[:-1])
        lone = ~(table["many"].to_numpy() | np.append(same, False) | np.insert(same, 0, False))
        # The last row waits for its right neighbour; it knows its left one.
        held = table.slice(len(table) - 1)
        if len(same) and same[-1]:
            held = held.set_column(5, "many", pa.array([True]))
        lone[-1] = False
        yield from table.filter(pa.array(lone)).select(["doc_id", "text_key", "start"]).combine_chunks().to_batches()
    if held is not None:
        yield from held.filter(pa.compute.invert(held["many"])).select(["doc_id", "text_key", "start"]).to_batches()


def covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """True for each word inside a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of each document.

    Words are split at ASCII white space and compared as they are. A word goes
    when a window of ``window`` words covers it whose words also start anywhere
    else, in the same document or another; all occurrences go. What remains is
    joined by single spaces. Texts shorter than a window stay whole; a NULL text
    has no words. Rows repeated with the same id and text count as copies of
    each other.
    """
    if window < 2 * ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {2 * ANCHOR_WORDS} words")
    texts = keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    anchors = materialize(_repeated_anchors(texts, window), "repeated-anchors")
    marked = (texts.join(anchors, same_row(texts, anchors), "left")
              .select(texts["doc_id"], texts["text_key"], "text", "anchors"))
    tree = (marked.where("anchors is not null")
            .mapInArrow(_suffixes(window), "head long, tail long, doc_id long, text_key long, start int, many boolean")
            .repartitionByRange("head", "tail").sortWithinPartitions("head", "tail"))
    alone = (tree.mapInArrow(_leaves, "doc_id long, text_key long, start int")
             .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("alone")))

    def cut(text: bytes, found: list[int] | None, lone: list[int] | None) -> tuple[int, int, bytes]:
        words = text.split()
        if not found:
            return len(words), 0, b" ".join(words)
        starts = np.setdiff1d(candidate_starts(word_hashes(words), np.array(found, np.int64), window),
                              np.array(lone or [], np.int64))
        gone = covered(starts, window, len(words))
        return len(words), int(gone.sum()), b" ".join(w for w, x in zip(words, gone.tolist(), strict=True) if not x)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())])
    return (marked.join(alone, same_row(marked, alone), "left").select(marked["doc_id"], "text", "anchors", "alone")
            .mapInArrow(per_row(cut, schema, keep=1), "doc_id long, n_words long, n_removed long, kept_text binary")
            .withColumn("kept_text", F.col("kept_text").cast("string")))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeated passages cover, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
