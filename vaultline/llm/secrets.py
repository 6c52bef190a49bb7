"""Search for secrets in texts, also where they are encoded or packed.

Each text starts a worklist. A layer taken from it is searched for secrets, and what
can be unwrapped in it goes back on the list: URL and Unicode escapes, base64 and
gzip or zlib data, in any order and depth. A layer that was seen before at the same
place in the text is not taken again, so data that unpacks to itself ends too. Every
layer knows where its characters stand in the text, so all spans refer to the text.
"""

from __future__ import annotations

import re
import zlib
from binascii import a2b_base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import per_row, read_table, text_or_empty

#: What counts as a secret, in the order in which kinds are told: pattern, and the
#: group with its least number of characters.
KINDS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

#: Bytes beyond ASCII stand in a layer as U+DC80 to U+DCFF, one for each byte.
_ESCAPE = re.compile(r"(?:%|\\x)([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})")
_LAST_ESCAPE = re.compile(rf"(?:{_ESCAPE.pattern})\Z")
_ESCAPED_RUN = re.compile(r"[%\\][%\\xu0-9A-Fa-f]+")
#: The shortest secret has 14 characters, which are 19 in base64. A line of 60 goes on in the next.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{19,}+(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]++)*+")
_PACKED = re.compile("\x1f\udc8b\x08|x[\x01\udc9c\udcda]")
#: Decoded base64 is worth a search if it has room for a secret or starts packed data.
_WORTH = re.compile(rb"[\t\n\r -~]{14}|\x1f\x8b\x08|x[\x01\x9c\xda]")
#: Unpacked data is read in blocks of this size, each with the end of the one before.
BLOCK, OVERLAP = 1 << 22, 1 << 12

#: Maps a span of a layer to a span of the text.
Where = Callable[[int, int], tuple[int, int]]
Layer = tuple[str, Where]


def _resolve(run: str) -> tuple[list[str], list[int], list[int]]:
    """An escaped run with all its escapes resolved, those made by other escapes too,
    and for each character the part of the run that it comes from."""
    chars, first, last = [], [], []
    for at, char in enumerate(run):
        begin = at
        while True:
            chars.append(char), first.append(begin), last.append(at + 1)
            escape = _LAST_ESCAPE.search("".join(chars[-6:]))
            if not escape:
                break
            size, code = len(escape[0]), int(escape[1] or escape[2], 16)
            begin, char = first[-size], chr(code + 0xDC00 if escape[1] and code > 127 else code)
            del chars[-size:], first[-size:], last[-size:]
    return chars, first, last


def _unescaped(text: str, where: Where) -> Iterator[Layer]:
    """The layer with its escapes resolved, if it has any."""
    if not _ESCAPE.search(text):
        return
    parts, first, last, done = [], [], [], 0
    for run in _ESCAPED_RUN.finditer(text):
        chars, begins, ends = _resolve(run[0])
        plain = np.arange(done, run.start())
        parts += text[done:run.start()], "".join(chars)
        first += plain, np.array(begins) + run.start()
        last += plain + 1, np.array(ends) + run.start()
        done = run.end()
    plain = np.arange(done, len(text))
    starts, stops = np.concatenate([*first, plain]), np.concatenate([*last, plain + 1])
    yield "".join(parts) + text[done:], lambda a, b: where(int(starts[a]), int(stops[b - 1]))


def _from_base64(text: str, where: Where) -> Iterator[Layer]:
    """A layer for each run of base64 that holds text or packed data."""
    for run in _BASE64.finditer(text):
        signs = run[0].replace("-", "+").replace("_", "/")
        places = None
        if "\n" in signs:
            places = np.flatnonzero(~np.isin(np.frombuffer(signs.encode(), np.uint8), (10, 13)))
            signs = signs.replace("\n", "").replace("\r", "")
        # A path or a name may stand right before the data, so all four beginnings count.
        for shift in range(4):
            rest = signs[shift:len(signs) - ((len(signs) - shift) % 4 == 1)]  # one sign alone makes no byte
            data = a2b_base64(rest + "=" * (-len(rest) % 4))
            if _WORTH.search(data):
                def back(a: int, b: int, start=run.start(), shift=shift, places=places) -> tuple[int, int]:
                    a, b = shift + 8 * a // 6, shift + (8 * b + 5) // 6
                    if places is not None:
                        a, b = int(places[a]), int(places[b - 1]) + 1
                    return where(start + a, start + b)

                yield data.decode("ascii", "surrogateescape"), back
                break


def _unpack(text: str, start: int) -> Iterator[tuple[bytes, int]]:
    """Blocks of the packed data that begins at ``start``, each with where reading stands."""
    packed, at = zlib.decompressobj(47), start
    try:
        while not packed.eof and at < len(text):
            data = text[at:at + 65536].encode("utf-8", "surrogateescape")
            at += 65536
            while data and not packed.eof:
                block = packed.decompress(data, BLOCK)
                data = packed.unconsumed_tail
                yield block, min(at, len(text)) - len(packed.unused_data)
    except (zlib.error, UnicodeEncodeError):  # not packed data after all, or damaged from here on
        return


def _unpacked(text: str, where: Where) -> Iterator[Layer]:
    """The blocks of all packed data in a layer. They stand where the packed data stands."""
    done = 0
    for head in _PACKED.finditer(text):
        if head.start() < done:
            continue
        sizes = [(len(block), stop) for block, stop in _unpack(text, head.start())]
        if not any(size for size, _ in sizes):
            continue
        done = sizes[-1][1]
        span, before = where(head.start(), done), b""
        for block, _ in _unpack(text, head.start()):
            if block:
                yield (before + block).decode("ascii", "surrogateescape"), lambda a, b, span=span: span
                before = block[-OVERLAP:]


def _inner(text: str, where: Where) -> Iterator[Layer]:
    yield from _unescaped(text, where)
    yield from _from_base64(text, where)
    yield from _unpacked(text, where)


def scan(text: str) -> tuple[list[tuple[str, int, int, int, str]]]:
    """Kind, start, end, layers unwrapped and characters of each secret in ``text``."""
    found: dict[tuple[int, int, int], tuple[int, str]] = {}
    seen = set()
    open_layers = [iter([(text, lambda a, b: (a, b))])]
    while open_layers:
        layer = next(open_layers[-1], None)
        if layer is None:
            open_layers.pop()
            continue
        content, where = layer
        depth = len(open_layers) - 1
        if depth and content:
            name = xxhash.xxh3_128_digest(content.encode("utf-8", "surrogatepass")), where(0, len(content))
            if name in seen:
                continue
            seen.add(name)
        for order, (pattern, group, least) in enumerate(KINDS.values()):
            for match in pattern.finditer(content):
                if match.end(group) - match.start(group) >= least:
                    start, end = where(*match.span())
                    found.setdefault((start, order, end), (depth, match[0]))
        open_layers.append(_inner(content, where))
    kinds = list(KINDS)
    return ([(kinds[order], start, end, *found[start, order, end]) for start, order, end in sorted(found)],)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of each document, ordered by place and kind.

    A secret has a ``kind``, ``start`` and ``end`` in code points of the text (end
    exclusive), ``layers`` (how many encodings were unwrapped to find it; 0 where it
    stands plainly) and ``found``, the characters that matched. A secret inside packed
    data stands where the packed data does. Secrets of one kind do not overlap within a
    layer. A NULL or empty text has none; repeated rows are searched each by itself.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.int32()), ("found", pa.string())]
    schema = pa.schema([("doc_id", pa.int64()), ("secrets", pa.list_(pa.struct(fields)))])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        per_row(scan, schema, keep=1),
        "doc_id long, secrets array<struct<kind: string, start: long, end: long, layers: int, found: string>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document: those that stand plainly
    counted by kind and as a digest, and all with the encoded ones as a list."""
    plain = F.filter("secrets", lambda s: s["layers"] == 0)
    count = lambda kind: F.size(F.filter("secrets", lambda s: (s["layers"] == 0) & (s["kind"] == kind))).cast("long")
    listed = lambda secrets: F.array_join(F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
