"""Each text operator against a brute-force version, on rows made up for the test:
nulls, empty and long texts, copies, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from vaultline.llm import (bpe, classifier, decontamination, licenses, line_dedup, quotations, rules, sharding, simhash,
                           substring_dedup)
from vaultline.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, fingerprint string, shard int, anchors string"


def _sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdeéf", k=draw.randint(1, 6))) for _ in range(words)).capitalize() + "."


def _rows() -> list[tuple]:
    draw = random.Random(7)
    passage = "\n".join(_sentence(draw, 20) for _ in range(4))
    base = _sentence(draw, 300)
    texts = [None, "", " \n ", "One", "two words", passage, f"Start here.\n{passage}\nEnd.", f"{passage}\n{passage}", base, base]
    texts += [base.replace(base.split()[i], "changed", 1) for i in (40, 90, 200)]
    texts += ["\n".join(_sentence(draw, 12) for _ in range(draw.randint(1, 9))) for _ in range(40)]
    texts += [" ".join(_sentence(draw, 15) for _ in range(1500)), "again and again " * 60]
    rows = [(i, text, f"s{i % 3}", None if i % 7 == 0 else "en", "x", 1, None) for i, text in enumerate(texts)]
    return [*rows, rows[5], rows[8], (None, passage, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_no_rows(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = b"YQ== 0\n"
    for frame in (simhash.near_duplicates(empty), simhash.keep_one_of_each(empty), rules.judge(empty), sharding.kd_shards(empty, 4),
                  line_dedup.remove_repeated_lines(empty), substring_dedup.remove_repeats(empty), licenses.find_notices(empty),
                  bpe.digests(empty, ranks), classifier.score_quality(empty, labels), decontamination.find_items(empty, items)):
        assert frame.count() == 0


def test_substring_dedup_equals_brute_force(docs):
    counts, texts = Counter(), [(i, (text or "").split(), text) for i, text, *_ in _rows()]
    for _, words, _ in texts:
        counts.update(tuple(words[i:i + 35]) for i in range(len(words) - 34))
    expected = Counter()
    for doc, words, _ in texts:
        gone = [False] * len(words)
        for i in range(len(words) - 34):
            if counts[tuple(words[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        expected[doc, len(words), sum(gone), " ".join(w for w, x in zip(words, gone) if not x)] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeats(docs).collect())) == expected
    assert any(removed for _, _, removed, _ in expected)


def test_line_dedup_equals_brute_force(docs):
    seen, expected = {}, {}
    ordered = sorted({(i is not None, i or 0, text or "") for i, text, *_ in _rows()})
    for has_id, doc, text in ordered:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            mark = tuple(lines[i].strip() for i in (a, b, c))
            if mark in seen:
                gone |= set(range(a, c + 1))
            seen[mark] = True
        expected[doc if has_id else None] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert {row.doc_id: row.text for row in got} == expected and len(got) == docs.count()
    cleaned = line_dedup.clean_lines_in_place(docs)
    assert cleaned.columns == docs.columns and {r.doc_id: r.text for r in cleaned.collect()} == expected


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least_reachable(prints: dict[int, int]) -> dict[int, int]:
    found = {i: i for i in prints}
    for _ in prints:
        after = {i: min(found[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if after == found:
            return found
        found = after
    return found


def test_near_duplicates_equal_brute_force(docs):
    prints = {i: _fingerprint(text) for i, text, *_ in _rows() if i is not None}
    least = _least_reachable(prints)
    got = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    assert {row.doc_id: (row.fingerprint % (1 << 64), row.component_id) for row in got} == {i: (prints[i], least[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(least.values()))


def test_crowded_fingerprints_lose_no_link(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(50)}
    centre = draw.getrandbits(64)
    values |= {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(150)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = {signed(v): v for v in values}
    edges = simhash.links(spark.createDataFrame([(v,) for v in prints], "fingerprint long")).collect()
    assert all((prints[e.a] ^ prints[e.b]).bit_count() <= 2 for e in edges)
    parts = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    got = {v: v for v in prints} | {row.node: row.root for row in parts}
    least = _least_reachable(prints)
    groups = lambda found: {frozenset(v for v in prints if found[v] == root) for root in set(found.values())}
    assert groups(got) == groups(least)


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(200)] + [(1000, 1001), (1001, 1000), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert len({got[i] for i in range(201)}) == 1 and got[1000] == got[1001] != got[0] and len(got) == 203


def test_rules_count_as_defined_and_judge_lines(spark, docs):
    got = {row.doc_id: row for row in rules.judge(docs).collect() if row.doc_id is not None}
    for doc, text, *_ in _rows():
        if doc is None:
            continue
        words = (text or "").split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        full = [line for line in (text or "").split("\n") if line.strip()]
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(full) - len(set(full)))
    prose = "This is a plain sentence that says something useful to read."
    menu = "Home | News | About | Contact | Search | Help | Login | Jobs | Press | Terms"
    judged = rules.judge(spark.createDataFrame([(1, f"{prose}\n{menu}\nAnother line follows here, and it ends as it should."), (2, f"{menu}\n{menu} | More\nHello.")], "doc_id long, text string"))
    rows = {r.doc_id: r for r in judged.collect()}
    assert rows[1].kept and menu not in rows[1].kept_text and not rows[2].kept


def test_shards_are_near_equal_and_numbered(docs):
    got = sharding.kd_shards(docs, 5).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, len((t or "").encode()) + 8) for i, t, *_ in _rows())
    largest, total = max(r["size"] for r in got), sum(r["size"] for r in got)
    for shard in range(5):
        rows = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r["size"] for r in rows) - total / 5) <= 2 * largest
    assert sharding.kd_shards(docs, target_bytes=total).select("shard").distinct().count() == 1


def test_bpe_equals_tiktoken_and_round_trips(spark):
    import base64

    import tiktoken

    ranks = bpe.read_ranks(bpe.default_ranks_path())
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    draw = random.Random(5)
    texts = [None, "", " ", "a" * 3000, "<|endoftext|> it's  x", "Grüße 漢字 🙂\n\n  end "]
    texts += ["".join(draw.choices(" \t\n\r\x0b\x1c\x85\xa0 aeb'st19²é漢🙂\0Ⅷ", k=draw.randint(1, 60))) for _ in range(3000)]
    rows = bpe.decode_ids(bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    digest = bpe.digests(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), ranks).first()
    assert digest.decoded_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_license_notices_with_typing_errors(spark):
    texts = {1: "Released under the MIT License.", 2: "x MIT, license MIT license", 3: "Licensed under the Apche Licence, Version 2.0", 4: "a summit license", 5: None,
             6: "Licensed under CC BY-NC 4.0."}
    got = {r.doc_id: r for r in licenses.find_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [tuple(p) for p in got[1].phrases] == [("mit", 3)] and [p.word for p in got[2].phrases] == [1, 3]
    assert not got[3].phrases and [(n.label, n.first_word, n.last_word, n.edits) for n in got[3].notices] == [("apache", 0, 7, 2)]
    assert not got[4].phrases and not got[4].notices and got[5].n_words == 0
    assert [n.label for n in got[6].notices] == ["cc-by-nc"]


def test_benchmark_items_are_found_reworded(spark):
    draw = random.Random(11)
    items = [(i, _sentence(draw, 30)) for i in range(12)] + [(50, None), (51, "")]
    reworded = items[3][1].split()
    reworded[4] = reworded[11] = reworded[18] = "other"
    texts = [_sentence(draw, 200) for _ in range(60)] + [None, ""]
    texts[5] += " " + items[2][1].upper()
    texts[9] = f"{texts[9]} {' '.join(reworded)} {texts[10]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, bench).collect()} == {(5, 2), (9, 3)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()} == set(range(62)) - {5, 9}


def test_long_benchmark_items_are_found(spark):
    draw = random.Random(12)
    items = [(i, _sentence(draw, words)) for i, words in enumerate((200, 300, 400, 30))]
    texts = [_sentence(draw, 600) for _ in range(60)]
    for i, text in items:
        words = texts[10 * i].split()
        texts[10 * i] = " ".join([*words[:45 + i], text, *words[45 + i:]])
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in found} == {(10 * i, i, 1.0) for i, _ in items}


def test_copies_of_an_item_leave_its_words_rare():
    draw = random.Random(13)
    items = decontamination.number_items([(0, " ".join(f"item{i}" for i in range(18)) + " often", None)])
    rows = [[-2 - draw.randrange(4096) for _ in range(60)] for _ in range(600)]
    for i, row in enumerate(rows):
        row[50] = items.vocabulary[b"often"]
        if i % 3 == 0:
            at = draw.randrange(50)
            row[at:at] = items.words[0]
    least = np.ones((len(items.vocabulary) + 1, 2, decontamination.MINIMA))
    codes = pa.array([np.array(row, np.int32).tobytes() for row in rows], pa.binary())
    decontamination._add_runs(least, pa.RecordBatch.from_arrays([codes] * 3, ["doc_id", "text_key", "codes"]))
    *words, often, passages = decontamination.distinct_counts(least).min(1)
    assert max(words) < 0.02 * passages and 300 < often < 1200 and passages > 1200


def test_quality_classifier_on_held_out_rows(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    got = classifier.score_quality(docs, labels)
    assert got.count() == docs.count()
    rows = got.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in rows) >= 0.93 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_shows_in_the_choice_of_words(spark):
    # Made-up documents; all words end alike, and only their beginnings tell good from bad.
    draw = random.Random(17)
    kinds = [[f"{start}{i}ing" for i in range(40)] for start in ("mud", "clear")]
    texts = [(i, " ".join(draw.choices(kinds[i % 2], k=60))) for i in range(600)]
    got = classifier.score_quality(spark.createDataFrame(texts, "doc_id long, text string"),
                                   spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, quality int"))
    rows = got.where("held_out").collect()
    assert rows and sum((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in rows) >= 0.95 * len(rows)


def test_quotations_rebuild_conversations(spark):
    # Invented mail: 3 answers 1, 5 answers 3; 2 is a thread of its own.
    messages = [(1, "Shall we meet?\nAt noon."), (2, "Lunch is ready."), (3, "> Shall we meet?\n> At noon.\nYes, gladly."),
                (5, "> > Shall we meet?\n>Yes,  gladly.\nGood."), (7, None), (None, "lost")]
    got = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert sorted((r.conversation_id, r.position, r.message_id, r.parent_id, r.text) for r in got) == [
        (1, 0, 1, None, "Shall we meet?\nAt noon."), (1, 1, 3, 1, "Yes, gladly."), (1, 2, 5, 3, "Good."),
        (2, 0, 2, None, "Lunch is ready."), (7, 0, 7, None, "")]


def test_shared_lines_do_not_outvote_the_quoted_message(spark):
    # Invented mail: 3 quotes all of 1, 6 quotes the middle of 4; 2 and 5 share greetings and endings with them.
    messages = [(1, "Hello\nCan we meet Monday?\nThanks"), (2, "Hello\nLunch is ready\nThanks"),
                (3, "> Hello\n> Can we meet Monday?\n> Thanks\nYes."),
                (4, "Dear all\nThe lift is out\nPlease walk\nRegards\nThe office"), (5, "Dear all\nThe lift is out\nPlease walk up\nPlease walk\nRegards"),
                (6, "> The lift is out\n> Please walk\n> Regards\nAgain?")]
    got = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: 4}


def test_deeper_quotations_join_a_thread_whose_message_is_missing(spark):
    # Invented mail: 3 answers a message that is not in the table and that quoted all of 1; 2 shares the greeting.
    messages = [(1, "Hello\nThe pump is broken."), (2, "Hello\nIt rains."),
                (3, "> > Hello\n> > The pump is broken.\n> Hello\n> We send a plumber.\nHe was here.")]
    found = quotations.link_quotations(spark.createDataFrame([*messages, (3, messages[2][1])], "message_id long, text string")
                                       .withColumns({"run": F.lit("x"), "parent_id": F.lit(9), "own": F.lit(None)})).collect()
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in found} == {1: (1, None), 2: (2, None), 3: (1, 1)} and len(found) == 3
    assert quotations.link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_sentences_of_any_script_end(spark):
    texts = ["\u092f\u0939 \u090f\u0915 " * 6 + "\u0935\u093e\u0915\u094d\u092f \u0939\u0948\u0964", "\u0647\u0630\u0627 \u0646\u0635 \u0637\u0648\u064a\u0644 " * 4 + "\u0647\u0646\u0627\u061f",
             "\u06cc\u06c1 \u0627\u06cc\u06a9 " * 6 + "\u06c1\u06d2\u06d4", "One two three four five six seven eight nine ten without an end"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    assert [r[0] for r in lines.orderBy("i").select(rules.failed_line(F.col("line"))).collect()] == [False, False, False, True]


def test_prose_may_mention_a_policy(spark):
    lines = ["Our privacy policy for the Roman archive was written in 1920 by two clerks.", "Read our privacy policy.",
             "By staying here you accept the use of cookies and all else in our cookie policy."]
    frame = spark.createDataFrame(list(enumerate(lines)), "i int, line string").orderBy("i")
    assert [r[0] for r in frame.select(rules.failed_line(F.col("line"))).collect()] == [False, True, True]
    assert [r[0] for r in frame.select(rules.failed_line(F.col("line"), ["roman archive", "two clerks"])).collect()] == [True, False, False]


def test_names_of_licenses_are_not_mended():
    labels = lambda text, **more: [label for label, *_ in licenses.scan(text.encode(), **more)[2]]
    assert labels("licensed under CC BY-ND 4.0") == ["cc-by-nd"] and labels("licensed undr CC BY-NC-SA 4.0") == ["cc-by-nc-sa"]
    assert labels("released under the NIST license") == [] and labels("relased under the MIT licence") == ["mit"]
    assert labels("free for kitchen use", notices={"free for kitchen user": "kitchen"}) == ["kitchen"]


def test_many_notices_in_one_text():
    # Every repetition has its place, in a time that grows with the text.
    words, places, notices = licenses.scan(b"Released under the MIT license. " * 5000)
    assert words == 25_000 and places == [("mit", 5 * i + 3) for i in range(5000)]
    assert notices == [("mit", 5 * i, 5 * i + 4, 0) for i in range(5000)]


def test_frequent_windows_equal_brute_force(spark):
    # One passage in every second document, over several partitions.
    passage = "first line\nsecond line\nthird line"
    texts = [(i, f"own {i}\n{passage}\nend {i}" if i % 2 else f"own {i}\nmore {i}\nend {i}") for i in range(3000)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own {i}\nend {i}" if i % 2 and i > 1 else text for i, text in texts}


def test_long_pieces_are_cheap_and_not_remembered():
    codec = bpe.Codec(bpe.read_ranks(bpe.default_ranks_path()))
    for text in ("abcdefgh" * 40_000, "\u6f22\u5b57\u4eee\u540d" * 40_000):
        assert codec.decode(codec.encode(text)) == text.encode()
    assert max(map(len, codec.pieces), default=0) < 1000 and max(map(len, codec.chunks), default=0) < 1000


def test_sources_that_differ_late_go_to_different_shards(spark):
    rows = [(i, "some text", f"https://{'ab'[i % 2]}.example/", "en") for i in range(400)]
    got = sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 2).collect()
    assert all((r.shard == 0) == (r.doc_id % 2 == 0) for r in got) and len(got) == 400


def test_nothing_is_dropped_without_labels(spark, docs):
    for labels in ([], [(1, 1), (2, 1), (3, None)]):
        assert classifier.keep_good(docs, spark.createDataFrame(labels, "doc_id long, quality int")).count() == docs.count()


def test_signatures_never_hide_a_word():
    draw = np.random.default_rng(2)
    words, cells = draw.integers(0, 10_000, 3000), draw.integers(0, 40, 3000)
    signs = decontamination.signatures(words, cells, 40)
    wide = decontamination._widened(signs, [0, 2])
    for cell in range(40):
        for level, reach in enumerate((0, 2)):
            around = set(words[(cells >= cell - reach) & (cells <= cell + 1 + reach)].tolist())
            item = [*list(around)[:20], *range(20_000, 20_005)]
            missing = np.bitwise_count(decontamination.signatures(np.array(item), np.zeros(len(item), int), 1)[0] & ~wide[level, cell]).sum()
            assert missing <= 5
