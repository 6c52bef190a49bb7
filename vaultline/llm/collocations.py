"""Phrases of two and three words that belong together, per language.

Counting every pair and triple of words takes most of the work, so they are counted as
numbers in counting quotient filters. Each frequent word of a language gets an id with
as many bits as there are ids, and three ids make a key. A permutation that can be undone
spreads the keys evenly; their first bits, the quotient, say where in a filter a key
belongs, and only the remaining bits are stored, all of them, so counts are exact and keys
can be read back. A filter is sorted, so filters of many parts of the corpus merge into one.

Texts reach the ids without a dictionary that every task holds: each chunk of text is
first stored with numbers of its own and the list of its words, and that list alone is
joined with the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.common import read_table, text_or_empty
from vaultline.operators.keys import number_rows
from vaultline.session import materialize

#: Words in a chunk of text, and different keys in a merged filter, about.
CHUNK_WORDS, FILTER_KEYS = 1_000_000, 2_000_000

#: Signs that end a piece become a byte that no text has, tabs spaces, A-Z lower case.
_BREAK = b"\xff"
_SIGNS = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


class _Numbers(dict):
    """Numbers words from 1 in the order in which they come; a break is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers: for each chunk and language its words, their counts and the numbers."""
    numbers: dict[str, _Numbers] = {}
    texts: dict[str, list[np.ndarray]] = {}
    size = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, parts in texts.items():
            codes = np.concatenate(parts)
            words = pa.array(list(numbers[lang])[1:], pa.binary()).cast(pa.string())
            counts = pa.array(np.bincount(codes, minlength=len(numbers[lang]))[1:].astype(np.int64))
            one = pa.array([0, len(words)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.ListArray.from_arrays(one, words), pa.ListArray.from_arrays(one, counts),
                 pa.array([codes.tobytes()], pa.binary())], ["lang", "words", "counts", "codes"])
        numbers.clear(), texts.clear()

    for batch in batches:
        for lang, text in zip(*batch.columns):
            lang = lang.as_py()
            if lang not in numbers:
                numbers[lang], texts[lang] = _Numbers({_BREAK: 0}), []
            tokens = text.as_py().translate(_SIGNS).replace(_BREAK, b" \xff ").split()
            texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, tokens), np.uint32, len(tokens)))
            texts[lang].append(np.zeros(1, np.uint32))
            size += len(tokens)
            if size > CHUNK_WORDS:
                yield from hand_on()
                size = 0
    yield from hand_on()


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def permute(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spreads keys evenly; ``restore`` undoes it. ``first`` has ``bits`` bits, ``rest`` twice as many."""
    rest = rest ^ (_mixed(first) >> np.uint64(64 - 2 * bits))
    return first ^ (_mixed(rest) >> np.uint64(64 - bits)), rest


def restore(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    first = first ^ (_mixed(rest) >> np.uint64(64 - bits))
    return first, rest ^ (_mixed(first) >> np.uint64(64 - 2 * bits))


def add_up(first: np.ndarray, rest: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different keys with the sum of their counts (1 each if none are given)."""
    order = np.lexsort((rest, first))
    first, rest = first[order], rest[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
    starts = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(np.append(starts, len(first)))
    else:
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return first[starts], rest[starts], sums.astype(np.int64)


def _cut(numbers: np.ndarray, size: int) -> bytes:
    """The lower ``size`` bytes of each number."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]).tobytes()


def _joined(data: bytes, at: int, numbers: int, size: int) -> np.ndarray:
    whole = np.zeros((numbers, 8), np.uint8)
    whole[:, :size] = np.frombuffer(data, np.uint8, numbers * size, at).reshape(-1, size)
    return whole.view("<u8").ravel()


def _sizes(bits: int) -> tuple[int, int]:
    """Bytes of a key's first part below its quotient, and of the rest."""
    return 1 if bits <= 24 else 2, (2 * bits + 7) // 8


def pack(first: np.ndarray, rest: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A counting quotient filter of sorted keys.

    The upper bits of ``first`` are the quotient: a filter stores how many keys each
    quotient has, and of the keys only the other bits. Counts take a byte; those of
    255 and more stand in full at the end.
    """
    below, after = _sizes(bits)
    quotients = (first >> np.uint64(8 * below)).astype(np.int64)
    low = int(quotients[0]) if len(quotients) else 0
    runs = np.bincount(quotients - low).astype(np.uint32)
    large = counts[counts >= 255].astype(np.uint64)
    return b"".join((np.array([low, len(runs), len(first), len(large)], np.uint32).tobytes(), runs.tobytes(),
                     _cut(first, below), _cut(rest, after), np.minimum(counts, 255).astype(np.uint8).tobytes(), large.tobytes()))


def unpack(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of a filter and their counts."""
    below, after = _sizes(bits)
    low, slots, keys, large = map(int, np.frombuffer(data, np.uint32, 4))
    runs = np.frombuffer(data, np.uint32, slots, 16)
    at = 16 + 4 * slots
    first = (np.repeat(np.arange(low, low + slots, dtype=np.uint64), runs) << np.uint64(8 * below)) | _joined(data, at, keys, below)
    rest = _joined(data, at + keys * below, keys, after)
    at += keys * (below + after)
    counts = np.frombuffer(data, np.uint8, keys, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.uint64, large, at + keys)
    return first, rest, counts


def _phrase_keys(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all pairs and triples of words that stand together; 0 separates."""
    pairs = (ids[:-1] << np.uint64(bits)) | ids[1:]
    is_pair = (ids[:-1] > 0) & (ids[1:] > 0)
    is_triple = is_pair[:-1] & is_pair[1:]
    first = np.concatenate([np.zeros(int(is_pair.sum()), np.uint64), ids[:-2][is_triple]])
    return first, np.concatenate([pairs[is_pair], pairs[1:][is_triple]])


def _filters(parts: int, bits: int):
    """Turns a chunk and the ids of its frequent words into filters, one for each part of the keys."""

    def of_chunk(words: pa.Table, chunk: pa.Table) -> pa.Table:
        found: list[tuple[int, bytes]] = []
        for codes in chunk["codes"]:
            codes = np.frombuffer(codes.as_py(), np.uint32)
            ids = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
            ids[words["number"].to_numpy()] = words["id"].to_numpy()
            first, rest, counts = add_up(*permute(*_phrase_keys(ids[codes], bits), bits))
            part = (first * np.uint64(parts)) >> np.uint64(bits)
            ends = np.searchsorted(part, np.arange(parts + 1))
            found += [(i, pack(first[a:b], rest[a:b], counts[a:b], bits)) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return pa.table({"part": pa.array([x[0] for x in found], pa.int32()), "filter": pa.array([x[1] for x in found], pa.binary())})

    return of_chunk


def _merged(least: int, bits: int):
    """Merges the filters of one part of the keys and reads back the frequent phrases."""

    def of_part(filters: pa.Table) -> pa.Table:
        sums, waiting, size = None, [], 0

        def merge() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return add_up(*(np.concatenate(x) for x in zip(*waiting)))

        for data in filters["filter"]:
            waiting.append(unpack(data.as_py(), bits))
            size += len(waiting[-1][0])
            if size > 2 * FILTER_KEYS:
                sums = merge()
                waiting, size = [sums], 0
        first, rest, counts = merge()
        often = counts >= least
        first, rest = restore(first[often], rest[often], bits)
        return pa.table({"w1": first.astype(np.int64), "w2": (rest >> np.uint64(bits)).astype(np.int64),
                         "w3": (rest & np.uint64((1 << bits) - 1)).astype(np.int64), "a": counts[often]})

    return of_part


def count_phrases(chunks: DataFrame, words: DataFrame, ids: int, total: int, least: int) -> DataFrame:
    """``w1``, ``w2``, ``w3`` and ``a`` of each pair (``w1`` is 0) and triple of word ids
    that occurs ``least`` times or more. The texts have ``total`` words; ids go up to ``ids``."""
    parts, bits = total // FILTER_KEYS + 1, max(1, ids.bit_length())
    listed = chunks.select("chunk", "lang", F.posexplode("words").alias("at", "word"))
    known = listed.join(words, ["lang", "word"]).select(F.col("chunk").alias("of_chunk"), (F.col("at") + 1).alias("number"), "id")
    filters = known.groupBy("of_chunk").cogroup(chunks.select("chunk", "codes").groupBy("chunk")).applyInArrow(
        _filters(parts, bits), "part int, filter binary")
    return filters.groupBy("part").applyInArrow(_merged(least, bits), "w1 long, w2 long, w3 long, a long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a a / (left right)), exact beyond 64 bits."""
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    square = (wide(a) * wide(a)).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", square, wide(left) * wide(right))


def find_collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most of the time.

    A phrase has two or three words within a piece of text between punctuation marks
    or line ends and occurs ``least`` times or more (``a``). It is cut into two parts with
    counts ``l`` and ``r`` where its ``score``, floor(1,000,000 a a / (l r)), is lowest. A phrase
    is left out if a longer one around it has ``inside_percent`` of its occurrences or
    more. ``n`` is the number of words of the language; ``rank`` orders by score, count and
    phrase. A NULL language is ``und``; NULL and empty texts have no words; repeated
    rows count each time. Only ``lang`` and ``text`` are read.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                           text_or_empty().cast("binary").alias("text")).mapInArrow(
        _chunks, "lang string, words array<string>, counts array<long>, codes binary")
    chunks = materialize(texts.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    counts = materialize(
        chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x"))
        .groupBy("lang", F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("f")), "counts")
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    total = counts.agg(F.sum("f")).first()[0] or 0
    numbered = number_rows(counts.where(F.col("f") >= least), ["lang", "word"], "id")
    words = materialize(numbered.frame, "words")
    phrases = materialize(count_phrases(chunks, words.select("lang", "word", "id"), numbered.count, total, least), "phrases")

    pairs = phrases.where("w1 = 0").select(F.col("w2").alias("p1"), F.col("w3").alias("p2"), F.col("a").alias("pair_f"))
    triples = phrases.where("w1 > 0")
    word = lambda i: words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}"))
    longest = (triples.select(F.explode(F.array(F.struct(F.col("w1").alias("p1"), F.col("w2").alias("p2")),
                                                F.struct(F.col("w2").alias("p1"), F.col("w3").alias("p2")))).alias("x"), "a")
               .groupBy("x.p1", "x.p2").agg(F.max("a").alias("longer")))
    two = (pairs.join(longest, ["p1", "p2"], "left").where(100 * F.coalesce("longer", F.lit(0)) < inside_percent * F.col("pair_f"))
           .select(F.col("p1").alias("w2"), F.col("p2").alias("w3"), F.col("pair_f").alias("a"))
           .join(word(2), "w2").join(word(3), "w3")
           .select("w2", F.concat_ws(" ", "word2", "word3").alias("phrase"), "a", F.col("f2").alias("l"), F.col("f3").alias("r"))
           .withColumn("score", _score("a", "l", "r")))
    part = lambda a, b, name: pairs.select(F.col("p1").alias(a), F.col("p2").alias(b), F.col("pair_f").alias(name))
    three = (triples.join(part("w1", "w2", "f12"), ["w1", "w2"]).join(part("w2", "w3", "f23"), ["w2", "w3"])
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .withColumns({"early": _score("a", "f1", "f23"), "late": _score("a", "f12", "f3")}))
    is_late = F.col("late") < F.col("early")
    three = three.select("w2", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                         F.when(is_late, F.col("f12")).otherwise(F.col("f1")).alias("l"),
                         F.when(is_late, F.col("f3")).otherwise(F.col("f23")).alias("r"), F.least("early", "late").alias("score"))
    found = two.unionByName(three).join(words.select(F.col("id").alias("w2"), "lang"), "w2")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
