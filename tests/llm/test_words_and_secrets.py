"""Collocations, spelling variants and secret scans against plain versions in Python.

All texts, keys and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import random
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest

from vaultline.llm import collocations, secrets, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n long, chunk string, code string, secrets string"


def _rows() -> list[tuple]:
    draw = random.Random(3)
    stock = ["".join(draw.choices("abÀéz", k=draw.randint(5, 8))) for _ in range(60)]
    stock = stock * 9 + [w[:i] + draw.choice("abé") + w[i + draw.randint(0, 1):] for w in stock for i in (0, 3)]
    texts = [None, "", " \t\n", "One", "New York, New York! new\tYORK; York"] + ["hot potato " * 3000]
    texts += ["aaaaaaz " * 300 + "aaaaabz " * 60 + "aaaacbz " * 12]
    texts += [" ".join(f"{draw.choice(stock)}{draw.choice(['', '', '', ',', '. ', chr(10)])}" for _ in range(draw.randint(1, 400)))
              for _ in range(80)]
    rows = [(i, t, ("en", "de", None)[i % 3], "x", 1, "c", "d", None) for i, t in enumerate(texts)]
    return [*rows, rows[8], rows[8], (None, texts[9], "en", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (collocations.find_collocations(empty), spelling.group_variants(empty), secrets.find_secrets(empty)):
        assert found.count() == 0


# -- phrases -------------------------------------------------------------------
def _phrases(least: int, top: int) -> set[tuple]:
    counts = {}
    lower = lambda t: t.encode().lower().decode()
    for _, text, lang, *_ in _rows():
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            of.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        total = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        around = Counter()
        for p, c in often.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], c)
        for p, a in often.items():
            if 100 * around[p] >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), a, left, right, total, -s) for i, (s, _, p, a, left, right) in enumerate(sorted(found)[:top])}
    return out


@pytest.mark.parametrize("chunk, keys, least, top", [(1_000_000, 2_000_000, 3, 2000), (500, 300, 2, 40)])
def test_phrases_equal_brute_force(docs, monkeypatch, chunk, keys, least, top):
    monkeypatch.setattr(collocations, "FILTER_KEYS", keys)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    found = [tuple(r) for r in collocations.find_collocations(docs, least, top).collect()]
    assert len(found) == len(set(found)) and set(found) == _phrases(least, top)


@pytest.mark.parametrize("bits", [1, 7, 19, 25, 32])
def test_filters_give_back_keys_and_counts(bits):
    draw = np.random.default_rng(1)
    first = draw.integers(0, 1 << bits, 5000, np.uint64)
    rest = draw.integers(0, (1 << 2 * bits) - 1, 5000, np.uint64, endpoint=True)
    spread = collocations.permute(first, rest, bits)
    assert int(spread[0].max()) < 1 << bits and int(spread[1].max()) < 1 << 2 * bits
    for a, b in zip(collocations.restore(*spread, bits), (first, rest)):
        assert (a == b).all()
    keys = collocations.add_up(np.repeat(first, 3), np.repeat(rest, 3), np.tile([1, 254, 10**12], 5000))
    for a, b in zip(collocations.unpack(collocations.pack(*keys, bits), bits), keys):
        assert (a == b).all()
    assert keys[2].sum() == 5000 * (10**12 + 255)


# -- spelling ------------------------------------------------------------------
def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("least, times", [(1, 2), (5, 1.5)])
def test_variants_equal_brute_force(docs, least, times):
    counts = Counter(w for _, t, *_ in _rows() for w in re.findall("[a-zÀ-ÿ]+", spelling.lower_ascii(t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= least}
    forms, near_counts = {}, {}
    for w, n in words.items():
        near = [v for v in words if _one_edit(w, v)]
        near_counts[w] = len(near)
        best = min(near, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= times * n:
            forms[w] = best
    expected = set()
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        expected.add((w, forms.get(w), root, n, near_counts[w], words.get(forms.get(w))))
    found = [tuple(r) for r in spelling.group_variants(docs, 6, least, times).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("aaaacbz", "aaaaabz", "aaaaaaz") in {x[:3] for x in expected}


# -- secrets -------------------------------------------------------------------
SECRET = "token=Zq81Lmwx"


def _found(text: str) -> list[tuple[str, str, int]]:
    return [(kind, text[start:end], layers) for kind, start, end, layers, _ in secrets.scan(text)[0]]


def test_plain_secrets():
    text = "é Api_Key\" : 'abcdefgh' AKIA0123456789AB paſſwd=12345678 token=short " + "0a" * 16 + " AKIAABC"
    assert _found(text) == [("assign", "Api_Key\" : 'abcdefgh", 0), ("access", "AKIA0123456789AB", 0), ("hex", "0a" * 16, 0)]
    assert _found("secret: token: abcdefgh") == []  # the first value, "token", is too short, and the search goes on behind it


def _b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


@pytest.mark.parametrize("wrap, layers", [
    (lambda s: "".join(f"%{ord(c):02X}" for c in s), 1),
    (lambda s: quote("".join(f"%{ord(c):02X}" for c in s), safe=""), 1),
    (lambda s: "".join(f"\\u{ord(c):04x}" for c in s), 1),
    (lambda s: _b64(s).rstrip("="), 1),
    (lambda s: "/cb/" + _b64(f"user=7 {s} ok").rstrip("="), 1),
    (lambda s: _b64(_b64(_b64(f"... {s} ..."))).rstrip("="), 3),
    (lambda s: _b64(gzip.compress(f"log {s}\n".encode() * 50)).rstrip("="), 2),
    (lambda s: _b64(zlib.compress(_b64(f"log {s} end").encode())).rstrip("="), 3),
    (lambda s: "".join(f"%{c:02x}" for c in gzip.compress(s.encode())), 2),
    (lambda s: _b64("\n".join(["x" * 50] * 9) + f"\n{s}\n").rstrip("="), 1),
])
def test_encoded_secrets_are_found_in_their_place(wrap, layers):
    hidden = wrap(SECRET)
    text = f"Éa 5 % of \\users: {hidden} and more"
    spans = [(start, end, depth, found) for kind, start, end, depth, found in secrets.scan(text)[0] if kind == "assign"]
    assert spans and {x[3] for x in spans} == {SECRET} and min(x[2] for x in spans) == layers
    begin = text.index(hidden)
    assert all(begin <= start < end <= begin + len(hidden) for start, end, *_ in spans)


def test_base64_span_covers_only_the_secret():
    hidden = _b64("x" * 30 + " " + SECRET + " " + "y" * 30)
    (_, start, end, _, _), = secrets.scan(hidden)[0]
    assert SECRET.encode() in base64.b64decode(hidden[start // 4 * 4:-(-end // 4) * 4]) and end - start <= 22


def test_lines_of_wrapped_base64_are_read_together():
    hidden = base64.encodebytes(f"{'some words ' * 8}{SECRET} {'and others ' * 9}".encode()).decode()
    assert [f for *_, f in secrets.scan(f"key:\n{hidden}\nend")[0]] == [SECRET]


def test_long_texts_take_time_in_proportion():
    import time

    for text in ("%" + "25" * 200_000 + "41", "token " * 100_000, "%5Cu0025" * 50_000, "VVVV" * 100_000, "a/" * 200_000,
                 _b64(gzip.compress(b"0 " * 20_000_000))):
        start = time.perf_counter()
        secrets.scan(text)
        assert time.perf_counter() - start < 20


def test_every_row_is_searched(spark):
    rows = [(1, SECRET), (1, SECRET), (2, None), (3, ""), (None, f"a {_b64(SECRET * 2)}"), (4, "words " * 300_000 + SECRET)]
    docs = spark.createDataFrame([(i, t, "en", "x", 1, "c", "d", "s") for i, t in rows], SCHEMA)
    found = Counter((r.doc_id, len(r.secrets)) for r in secrets.find_secrets(docs).collect())
    assert found == Counter({(1, 1): 2, (2, 0): 1, (3, 0): 1, (None, 1): 1, (4, 1): 1})
