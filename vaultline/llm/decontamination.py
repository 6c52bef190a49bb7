"""Finds benchmark items that stand in the corpus, word for word or reworded.

Texts are cut into passages of 16 words, weighted by TF-IDF over the benchmark's
words. A randomised SVD of all passages, added up task by task, gives a space of
few dimensions in which passages about the same thing lie close. Two neighbouring
passages at a time are compared there by cosine with every item, and with every
piece of an item that is longer than they are. What comes close to any piece is
then checked in words: the longest common subsequence must hold most of the whole
item, and the item's answer must be there too.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import keyed_texts, read_table, run_hashes, text_or_empty
from vaultline.session import materialize

PASSAGE_WORDS = 16
WINDOW_WORDS = 2 * PASSAGE_WORDS
RANK = 96
#: Words in more than this share of the passages say nothing, unless a piece has no rarer ones.
COMMON_SHARE = 0.02
RAREST_OF_PIECE = 5
#: A word counts once for each distinct run of so many words that it begins or ends.
RUN_WORDS = 4
#: Minima kept for each count of distinct runs; it is then right to about a seventh.
MINIMA = 48
#: Words of no item are told apart by so many numbers.
OTHER_WORDS = 4096
#: Of copies with up to three words in ten changed, one in 250 at most lies further off.
MIN_COSINE = 0.3
#: Share of an item's words that the common subsequence must hold, and of its answer's.
MIN_OVERLAP = 0.6
#: Without a column ``answer``, an item's last words are its answer.
ANSWER_WORDS = 5
#: Items compared in one pass over the corpus; more items take more passes.
BLOCK_ITEMS = 5_000
#: Arrays that one task adds up, and that reach the program in the end, at most.
FAN_IN = 16
#: Bits of the signature that tells which words stand in a passage.
SIGNATURE_BITS = 256
#: Rows whose vectors are in memory at a time.
SLICE_ROWS = 500

_CODED = "doc_id long, text_key long, codes binary"


@dataclass
class Items:
    """A block of benchmark items as numbers: one for each distinct word."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    words: list[list[int]]
    answers: list[list[int]]


def number_items(rows: list[tuple[int, str, str | None]]) -> Items:
    """Numbers the lower-cased words of (id, text, answer) rows. Items without words are left out."""
    items = Items([], {}, [], [])
    for item, text, answer in rows:
        code = lambda t: [items.vocabulary.setdefault(w, len(items.vocabulary)) for w in t.lower().encode().split()]
        if words := code(text or ""):
            items.ids.append(item)
            items.words.append(words)
            items.answers.append(code(answer or "") or words[-ANSWER_WORDS:])
    return items


def pieces(words: list[int]) -> list[list[int]]:
    """An item in pieces as long as a window; they overlap where it does not divide evenly."""
    count = -(-len(words) // WINDOW_WORDS)
    starts = np.linspace(0, max(0, len(words) - WINDOW_WORDS), count).astype(int)
    return [words[at:at + WINDOW_WORDS] for at in starts.tolist()]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def common_words(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    free = all_free = (1 << len(item)) - 1
    for word in passage:
        if hit := places.get(word, 0) & free:
            free = (free + hit | free - hit) & all_free
    return len(item) - free.bit_count()


def _tokens(batch: pa.RecordBatch, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Used words of a batch, the passage each stands in, each row's first passage, and each row's codes."""
    codes = [np.frombuffer(x.as_py(), np.int32) for x in batch.column(2)]
    first = np.cumsum([0, *(-(-len(c) // PASSAGE_WORDS) for c in codes)])
    terms, cells = [], []
    for row, start in zip(codes, first, strict=False):
        at = np.flatnonzero(used[np.maximum(row, -1)])  # -1, a word of no item, reads the last entry: unused
        terms.append(row[at])
        cells.append(at // PASSAGE_WORDS + start)
    return np.concatenate(terms), np.concatenate(cells), first, codes


def _sum_cells(values: np.ndarray, cells: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of ``values`` in each of ``n`` cells; ``cells`` ascends."""
    out = np.zeros((n, values.shape[1]), values.dtype)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    if len(starts):
        out[cells[starts]] = np.add.reduceat(values, starts)
    return out


def _gathered(coded: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, pa.RecordBatch], None],
              join: np.ufunc = np.add, empty: float = 0.0) -> np.ndarray:
    """Joins one array of a fixed shape over all rows: in each task, then in a few, then here."""
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.full(shape, empty)
        for batch in _slices(batches):
            add(total, batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.full(shape, empty)
        for batch in batches:
            for part in batch.column(0):
                join(total, np.frombuffer(part.as_py()).reshape(shape), out=total)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts, tasks = coded.mapInArrow(in_task, "total binary"), coded.rdd.getNumPartitions()
    while tasks > FAN_IN:  # no task gets more than about so many arrays, however large the corpus
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(together, "total binary")
    total = np.full(shape, empty)
    for row in parts.collect():
        join(total, np.frombuffer(row[0]).reshape(shape), out=total)
    return total


def _add_runs(least: np.ndarray, batch: pa.RecordBatch) -> None:
    """Enters the runs of words around each item word, and (last) those that begin a passage.

    Equal runs have equal hashes, so what is copied changes nothing, however often.
    """
    gap, parts, starts, size = np.full(RUN_WORDS - 1, -1, np.int32), [], [], RUN_WORDS - 1
    for value in batch.column(2):
        row = np.frombuffer(value.as_py(), np.int32)
        parts += [gap, row]
        starts.append(np.arange(size, size + len(row), PASSAGE_WORDS))
        size += len(row) + len(gap)
    words = np.concatenate([*parts, gap])
    runs = run_hashes(words.astype(np.uint64), RUN_WORDS)
    at, first = np.flatnonzero(words >= 0), np.concatenate(starts)
    for side, places in enumerate((at - RUN_WORDS + 1, at)):
        found = runs[np.append(places, first)]
        cell = (np.append(words[at], np.full(len(first), len(least) - 1)) * 2 + side) * MINIMA + (found % MINIMA).astype(np.int64)
        np.minimum.at(least.reshape(-1), cell, (found >> np.uint64(11)) / 2.0 ** 53)


def distinct_counts(least: np.ndarray) -> np.ndarray:
    """How many distinct hashes went into each row of minima, each hash into one of its cells."""
    load = np.geomspace(1e-4, 1e12, 4000)  # hashes a cell, and the mean minimum that they lead to
    mean = -np.expm1(-load) / load
    return least.shape[-1] * np.exp(np.interp(-np.log(least.mean(-1)), -np.log(mean), np.log(load)))


def latent_space(coded: DataFrame, items: Items) -> np.ndarray:
    """A vector for each word of the items, weighted by rarity (zero for common words).

    The items' own passages are added to the corpus with as much weight as all of
    it, so that every item has a place in the space even if it stands nowhere.

    A word is as common as the distinct runs of words that it ends, or that it
    begins if these are fewer. An item copied into many documents thus leaves its
    own words rare, wherever in a passage it begins.
    """
    n_terms = len(items.vocabulary)

    counts = distinct_counts(_gathered(coded, (n_terms + 1, 2, MINIMA), _add_runs, np.minimum, 1.0)).min(1)
    passages, seen = max(counts[-1], 1), np.maximum(counts[:-1], 1)
    parts = [part for words in items.words for part in pieces(words)]
    used = np.append(seen <= COMMON_SHARE * passages, False)
    for words in parts:
        used[sorted(set(words), key=lambda w: (seen[w], w))[:RAREST_OF_PIECE]] = True
    weight = np.log1p(passages / seen)
    start = np.random.default_rng(0).normal(size=(n_terms, RANK)) * weight[:, None]

    def multiply(total: np.ndarray, batch: pa.RecordBatch) -> None:
        terms, cells, first, _ = _tokens(batch, used)
        sums = _sum_cells(start[terms], cells, first[-1])
        order = np.argsort(terms, kind="stable")
        total += _sum_cells(sums[cells[order]], terms[order], n_terms) * weight[:, None]

    product, own = _gathered(coded, (n_terms, RANK), multiply), np.zeros((n_terms, RANK))
    for words in parts:
        rare = [w for w in words if used[w]]
        np.add.at(own, rare, start[rare].sum(0) * weight[rare, None])
    product += own * max(1.0, np.linalg.norm(product) / max(np.linalg.norm(own), 1e-9))
    basis = np.linalg.svd(product, full_matrices=False)[0]
    return (basis * (weight * used[:-1])[:, None]).astype(np.float32)


def signatures(words: np.ndarray, cells: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` cells a bit for every word in it; different words may share a bit."""
    bits = np.zeros((n, SIGNATURE_BITS), np.uint8)
    bits[cells, words.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(24)] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


def _widened(signs: np.ndarray, reaches: list[int]) -> np.ndarray:
    """The signatures of each window with 0, 1, 2... passages on either side, for each of ``reaches``."""
    out, wide = [], signs.copy()
    wide[:-1] |= signs[1:]
    for reach in range(reaches[-1] + 1):
        if reach:
            inner = wide.copy()
            wide[1:] |= inner[:-1]
            wide[:-1] |= inner[1:]
        if reach in reaches:
            out.append(wide.copy())
    return np.stack(out)


def _matches(items: Items, space: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    used = np.append(np.abs(space).sum(1) > 0, False)
    parts = [pieces(words) for words in items.words]
    wanted = unit(np.stack([space[part].sum(0) for of_item in parts for part in of_item]))
    item_of = [item for item, of_item in enumerate(parts) for _ in of_item]
    distinct = [set(words) for words in items.words]
    reaches = [-(-len(words) // PASSAGE_WORDS) * PASSAGE_WORDS for words in items.words]
    levels = sorted({reach // PASSAGE_WORDS for reach in reaches})
    level_of = np.searchsorted(levels, [reaches[item] // PASSAGE_WORDS for item in item_of])
    signs_of = signatures(np.concatenate([np.array(words) for words in items.words]),
                          np.repeat(np.arange(len(items.words)), [len(words) for words in items.words]), len(items.words))[item_of]
    # So many words of an item may be missing; two missing words may share a bit, never the other way round.
    spare = np.array([(1 - MIN_OVERLAP) * len(items.words[item]) + 1e-9 for item in item_of])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            terms, cells, first, codes = _tokens(batch, used)
            sums = _sum_cells(space[terms], cells, first[-1] + 1)
            starts, rows_of = first.tolist(), np.repeat(np.arange(len(codes)), np.diff(first)).tolist()
            last = np.isin(np.arange(first[-1]), first[1:] - 1)
            windows = unit(sums[:-1] + np.where(last[:, None], 0, sums[1:]))
            known = [np.flatnonzero(row >= 0) for row in codes]
            around = _widened(signatures(np.concatenate([row[at] for row, at in zip(codes, known)]), np.concatenate(
                [at // PASSAGE_WORDS + begin for at, begin in zip(known, starts)]), len(windows)), levels) if len(windows) else None
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for start in range(0, len(windows), 4096):
                near = windows[start:start + 4096] @ wanted.T
                seen, held = None, {}
                close, near_to = np.nonzero(near >= MIN_COSINE)
                missing = np.bitwise_count(signs_of[near_to] & ~around[level_of[near_to], start + close]).sum(1)
                likely = missing <= spare[near_to]
                for at, piece in zip(close[likely].tolist(), near_to[likely].tolist(), strict=True):
                    if at != seen:
                        seen, held, row = at, {}, rows_of[start + at]
                        begin, whole = (start + at - starts[row]) * PASSAGE_WORDS, codes[row]
                    item = item_of[piece]
                    if (row, item) in best and best[row, item][0] == 1:
                        continue
                    words, reach = items.words[item], reaches[item]
                    if reach not in held:  # the words around, shared by items of about this length
                        held[reach] = set(whole[max(0, begin - reach):begin + WINDOW_WORDS + reach].tolist())
                    if len(distinct[item] - held[reach]) > (1 - MIN_OVERLAP) * len(words) + 1e-9:
                        continue  # too many words missing for any order of the others
                    part = whole[max(0, begin - len(words)):begin + WINDOW_WORDS + len(words)].tolist()
                    share = common_words(words, part) / len(words)
                    answer = items.answers[item]
                    if share >= MIN_OVERLAP and common_words(answer, part) >= MIN_OVERLAP * len(answer):
                        best[row, item] = max(best.get((row, item), (0, 0)), (share, float(near[at, piece])))
            rows = pa.array([row for row, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array([items.ids[item] for _, item in best], pa.int64()),
                pa.array([x for x, _ in best.values()], pa.float64()), pa.array([x for _, x in best.values()], pa.float64())],
                ["doc_id", "text_key", "item_id", "overlap", "cosine"])

    return run


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id``, ``overlap`` and ``cosine`` of each item found in a document.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. ``overlap``
    is the share of the item's words that the document has in the same order.
    Words are compared in lower case. NULL texts, empty ones and items without
    words match nothing.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text"), answer.alias("answer")).distinct()
    blocks = -(-rows.count() // BLOCK_ITEMS)
    found = docs.sparkSession.createDataFrame([], "doc_id long, text_key long, item_id long, overlap double, cosine double")
    for block in range(blocks):
        items = number_items(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text", "answer").collect())
        if not items.ids:
            continue

        def code(batches: Iterator[pa.RecordBatch], find=items.vocabulary) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = [np.array([find[w] if w in find else -2 - zlib.crc32(w) % OTHER_WORDS
                                  for w in text.as_py().lower().encode().split()], np.int32).tobytes()
                        for text in batch.column(2)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made, pa.binary())],
                                                 ["doc_id", "text_key", "codes"])

        coded = materialize(keyed_texts(docs).mapInArrow(code, _CODED), "coded")
        space = latent_space(coded, items)
        found = found.union(coded.mapInArrow(_matches(items, space), found.schema))
    return found


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "overlap", "cosine")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_items(docs, benchmark).select(F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_key")).distinct()
    return docs.join(leaks, F.col("doc_id").cast("long").eqNullSafe(F.col("_leak_id"))
                     & (F.xxhash64(text_or_empty()) == F.col("_leak_key")), "left_anti")
