"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` file.

A piece of text is covered from the left with the longest vocabulary entries
that an Aho-Corasick automaton finds (pyahocorasick takes strings, so bytes are
mapped to Latin-1). A token may follow another only if merging their bytes by
rank gives back exactly these two tokens; that answer is remembered per pair.
When no entry fits, the last token is shortened instead, and a position proved
to be a dead end is never tried again, so the work grows with the length of the
piece. A sequence whose neighbours are all compatible is the one that merging by
rank produces, so results equal those of the tiktoken library.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import per_row, read_table, text_or_empty

#: The pattern published with the rank files: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of answers of each kind that a Python worker remembers, and the longest answer kept.
REMEMBERED = 80 << 20
LONGEST_REMEMBERED = 1 << 10
#: What an entry of a dictionary takes beside its key and value.
ENTRY = 100
NEVER = 1 << 40


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line for each token, base64 bytes and rank."""
    with open(path, "rb") as file:
        return file.read()


class Memory(dict):
    """Remembers a function's answers, but for long ones; starts anew when it is full."""

    def __init__(self, function):
        self.function, self.held = function, 0

    def __missing__(self, key):
        found = self.function(key)
        size = getsizeof(key) + getsizeof(found)
        if size <= LONGEST_REMEMBERED:
            self.held += size + ENTRY
            if self.held > REMEMBERED:
                self.clear()
                self.held = size + ENTRY
            self[key] = found
        return found


class Codec:
    """Encodes text to token ids and back. Bytes are held as Latin-1 strings."""

    def __init__(self, ranks: bytes):
        lines = map(bytes.split, ranks.splitlines())
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.texts = {rank: token.decode("latin-1") for rank, token in self.tokens.items()}
        self.ids = {text: rank for rank, text in self.texts.items()}
        self.many = max(self.ids.values()) + 2
        self.longest = max(map(len, self.ids))
        self.bytes = np.frombuffer(b"".join(self.tokens.values()), np.uint8)
        self.sizes, self.places = np.zeros((2, self.many), np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.places[list(self.tokens)] = np.cumsum([0, *map(len, self.tokens.values())])[:-1]
        self.automaton = ahocorasick.Automaton()
        for text, rank in self.ids.items():
            self.automaton.add_word(text, rank)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT).findall
        self.spaces = re.compile(r"\s | \s|\0").search
        self.halves, self.edges, self.fits = Memory(self._halves), Memory(self._edge), Memory(self._fits)
        self.pieces, self.chunks = Memory(self._piece), Memory(self._chunk)

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two parts whose merge by rank makes ``token`` (of two bytes or more); None if merging never does."""
        parts = list(token)
        while len(parts) > 2:
            rank, i = min((self.ids.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, at: tuple[str, int]) -> list[tuple[str, int]] | None:
        """What stands at one edge of a token (0: left, 1: right) while it is merged,
        with the rank at which each part is merged further."""
        token, side = at
        edge, rank = [], NEVER
        while True:
            edge.append((token, rank))
            if len(token) == 1:
                return edge
            halves = self.halves[token]
            if halves is None:
                return None
            token, rank = halves[side], self.ids[token]

    def _fits(self, pair: int) -> bool:
        """Whether a token may follow another (``first * many + second``): at no
        time do the parts at their common edge merge before either is merged away
        from it."""
        first, second = divmod(pair, self.many)
        left = self.edges[self.texts[first], 1] if first in self.texts else []
        right = self.edges[self.texts[second], 0]
        if left is None or right is None:
            return False
        for a, until_a in left:
            for b, until_b in right:
                rank = self.ids.get(a + b)
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def _piece(self, piece: str) -> bytes:
        """The ids of one match of the split pattern."""
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return self.ids[text].to_bytes(4, "little")
        fits, many, find, reach, longest = self.fits, self.many, self.ids.get, self.automaton.longest_prefix, self.longest
        # An empty token that anything may follow stands before the piece.
        before, ids, starts, dead, at, length = many - 1, [], [], set(), 0, len(text)
        size = reach(text[:longest])
        while at < length:
            while size:
                end = at + size
                token = find(text[at:end])
                if token is not None and fits[before * many + token] and end not in dead:
                    ids.append(token)
                    starts.append(at)
                    before, at = token, end
                    size = reach(text[at:at + longest])
                    break
                size -= 1
            else:
                # Nothing leads on from here: go back and shorten the token before.
                dead.add(at)
                ids.pop()
                size = at - starts[-1] - 1
                at = starts.pop()
                before = ids[-1] if ids else many - 1
        return array("I", ids).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(chunk)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers.

        The pattern always cuts before a single space between two other
        characters. Unless white space meets white space, the text is cut there
        first, and frequent words are looked up together with their signs.
        """
        if self.spaces(text):
            return self._chunk(text)
        return b"".join(map(self.chunks.__getitem__, text.replace(" ", "\0 ").split("\0")))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids in the form of ``encode`` stand for."""
        found = np.frombuffer(ids, "<u4")
        sizes = self.sizes[found]
        ends = np.cumsum(sizes)
        # Where each byte stands in the vocabulary's bytes, laid end to end.
        places = np.repeat(self.places[found] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[places].tobytes()


@lru_cache(4)
def _codec(ranks: bytes) -> Codec:
    """One codec for each Python worker and vocabulary."""
    return Codec(ranks)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` of each document: little-endian unsigned
    32-bit numbers in a row, the form in which training reads them.

    Special tokens in a text are ordinary text. A NULL or empty text gives no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, about a megabyte
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        per_row(lambda text: (_codec(shared.value).encode(text),), schema, keep=1), "doc_id long, token_ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary()), ("decoded", pa.binary())])
    return encoded.select("doc_id", "token_ids").mapInArrow(
        per_row(lambda ids: (ids, _codec(shared.value).decode(ids)), schema, keep=1),
        "doc_id long, token_ids binary, decoded binary")


def token_report(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of their decoded bytes.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    return digests(read_table(spark, data_dir, "documents"), read_ranks(ranks_path or default_ranks_path()))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of ids and decoded bytes."""
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
