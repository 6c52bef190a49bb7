"""Spelling variants: words one edit apart, grouped under their most frequent form.

Comparing all words is out of the question, and so is writing out every string one
edit away from a word in a full alphabet. Letters are therefore hashed to four
symbols first. Two words one edit apart have reduced words at most one edit apart, and
a reduced word has only a few neighbours; these are joined with the reduced
vocabulary, and the candidates are checked on the words themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import text_or_empty
from vaultline.session import materialize

#: Letters that make up words; only A-Z have their case folded.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "0123"
#: Different words that a task holds before it hands its counts on.
HELD_WORDS = 200_000

_WORD = re.compile("[a-zÀ-ÿ]+")


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        hand_on = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(word for word in _WORD.findall(lower_ascii(text.as_py())) if len(word) >= min_length)
                if len(counts) > HELD_WORDS:
                    yield hand_on()
                    counts.clear()
        yield hand_on()

    return (docs.select(text_or_empty().alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def reduced(word: str) -> Column:
    """The word with each letter hashed to one of ``SYMBOLS``."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[crc32(letter.encode()) % len(SYMBOLS)] for letter in LETTERS))


def neighbourhood(code: str) -> Column:
    """The reduced word itself and those one edit away from it.

    Each pair of neighbours is met from one side only: a missing symbol from the
    longer word, another symbol from the word with the smaller one.
    """
    places = F.sequence(F.lit(1), F.length(code))
    before = lambda i: F.substring(F.col(code), F.lit(1), i - 1)
    after = lambda i: F.substring(F.col(code), i + 1, F.length(code))
    shorter = F.array_distinct(F.transform(places, lambda i: F.concat(before(i), after(i))))

    def changed_to(symbol: str) -> Column:
        smaller = F.filter(places, lambda i: F.substring(F.col(code), i, F.lit(1)) < symbol)
        return F.transform(smaller, lambda i: F.concat(before(i), F.lit(symbol), after(i)))

    return F.concat(F.array(code), shorter, *map(changed_to, SYMBOLS[1:]))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of each pair of ``words`` one edit apart: ``word``, ``other`` and ``other_n``."""
    coded = words.withColumn("code", reduced("word"))
    asked = coded.select("word", "n", "code", F.explode(neighbourhood("code")).alias("sought"))
    known = coded.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("code").alias("other_code"))
    pairs = asked.join(known, (F.col("sought") == F.col("other_code"))
                       & ((F.col("code") != F.col("other_code")) | (F.col("word") < F.col("other")))
                       & (F.levenshtein("word", "other", 1) == 1))
    # One row for each pair leaves the join; its two directions are made afterwards.
    return pairs.select(F.explode(F.array(
        F.struct("word", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Every pass doubles the steps already taken. A form is several times as
    frequent as its word, so chains are short and have no cycles.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Each frequent word with the spelling that it is likely a variant of.

    Words are runs of Latin letters, A-Z in lower case, with ``min_length`` letters and
    ``min_count`` occurrences (``n``) at least. Near words differ by one inserted,
    deleted or replaced letter; ``n_near`` counts them. ``form`` is the most frequent
    near word (of equals the first in code point order) if it is ``times`` as frequent
    as the word, else NULL; ``form_n`` is its count. ``root`` is the end of the chain of
    forms, the word itself if it has none. A NULL or empty text has no words; repeated
    rows count each time; only the column ``text`` is read.
    """
    words = materialize(count_words(docs, min_length, min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best"))
    found = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= times * F.col("n")
    forms = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")), "variants")
    return forms.join(last_forms(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
