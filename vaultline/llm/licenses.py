"""Search for short license notices, exact and with typing errors.

A notice that stands in a text with at most two edits still holds one of its
three pieces unchanged (pigeonhole). An Aho-Corasick automaton finds the pieces
of all notices in one pass; around each hit the ``regex`` library then looks for
the whole notice within the allowed number of edits and tells where it stands.
Short names that tell licenses apart (``by nc``, ``by nd``) must stand unedited.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import per_row, read_table, text_or_empty

#: Exact phrases and the labels that they give.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Short notices, in lower-case words, that are searched with up to MAX_EDITS edits.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "released under the isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "terms of the mozilla public license": "mpl",
}
MAX_EDITS = 2
#: Names that a letter or two turn into another license's name.
NAMES = frozenset(("mit", "isc", "bsd", "cc", "by", "sa", "nc", "nd"))

#: Every byte that is not part of a word becomes a space, A-Z lower case.
_TO_WORDS = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else c + 32 if 65 <= c <= 90 else 32
                  for c in range(256))


@lru_cache(4)
def _seeds(notices: tuple[str, ...]) -> ahocorasick.Automaton:
    """The pieces of all notices, each with its notices and places in them."""
    pieces: dict[str, list[tuple[str, int]]] = {}
    for notice in notices:
        cuts = [len(notice) * i // (MAX_EDITS + 1) for i in range(MAX_EDITS + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((notice, end))
    automaton = ahocorasick.Automaton()
    for piece, uses in pieces.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton


@lru_cache(None)
def _pattern(notice: str) -> regex.Pattern:
    return regex.compile(rf"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={MAX_EDITS}}}")


def _names(words: str) -> list[str]:
    return [word for word in words.split() if word in NAMES]


def fuzzy_notices(words: str, notices: Mapping[str, str] = NOTICES) -> list[tuple[str, int, int, int]]:
    """Label, first word, last word and edits of each notice in space-joined words."""
    found = {}
    for end, uses in _seeds(tuple(notices)).iter(words):
        for notice, offset in uses:
            start = max(0, end + 1 - offset - MAX_EDITS)
            match = _pattern(notice).search(words, start, end + 1 - offset + len(notice) + MAX_EDITS)
            if match:
                text = match.group()
                first = match.start() + len(text) - len(text.lstrip())
                last = match.end() - (len(text) - len(text.rstrip()))
                # Whole words, as an edit may leave out a word's end.
                whole = words[words.rfind(" ", 0, first) + 1:last] + words[last:last + MAX_EDITS + 1].split(" ")[0]
                names = _names(notice)
                if not names or names == _names(whole):
                    found[notices[notice], first, last] = sum(match.fuzzy_counts)
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == 32)
    kept, taken = [], bytearray(len(spaces) + 1)
    # Notices differ by a few letters, so only the closest is told where several match.
    for (label, start, end), edits in sorted(found.items(), key=lambda x: (x[1], x[0])):
        first, last = np.searchsorted(spaces, (start, end)).tolist()
        if not any(taken[first:last + 1]):
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            kept.append((label, first, last, edits))
    return sorted(kept)


def scan(text: bytes, notices: Mapping[str, str] = NOTICES) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, int]]]:
    """Number of words, the places of exact phrases, and the fuzzy notices of a text."""
    words = text.translate(_TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at, counted, word = joined.find(sought), 0, 0
        while at >= 0:
            word += joined.count(b" ", counted, at)
            places.append((label, word))
            at, counted = joined.find(sought, at + 1), at
    return len(words), places, fuzzy_notices(joined[1:-1].decode("utf-8", "replace"), notices)


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``notices`` of each document.

    ``phrases`` holds label and first word (from 0) of each place where an exact
    phrase stands; ``notices`` holds label, first word, last word and edits of
    each notice found by fuzzy search. Words are runs of digits, letters in lower
    case and characters beyond ASCII. A NULL text is empty and has neither. Repeated
    rows each get their result. The argument ``notices`` maps each notice sought, as
    such words joined by spaces, to its label.
    """
    sought = dict(notices)
    phrases = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    found = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                  ("last_word", pa.int64()), ("edits", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("phrases", phrases), ("notices", found)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        per_row(lambda text: scan(text, sought), schema, keep=1),
        "doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
        "notices array<struct<label: string, first_word: long, last_word: long, edits: int>>")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license labels of every document.

    ``score`` is 1 where an exact phrase stands, else it falls with the edits of
    the closest notice; 0 where none was found.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return find_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).when(F.size("notices") > 0, 1.0 - 0.1 * F.array_min("notices.edits"))
        .otherwise(0.0).alias("score"))
