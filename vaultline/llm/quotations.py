"""Conversations rebuilt from the quotations in messages.

Replies repeat what they answer in lines that begin with ``>``, once for each
level. All that a message quotes at one level is normalised and hashed as one
passage; so is all that each message wrote itself. The latest earlier message that
wrote just this passage is the one answered. Where nobody did, the quotation is partial:
then runs of consecutive lines are hashed too, and the longest run found decides, so a greeting
or a signature that many messages share does not outweigh the rest. Deeper levels
tell what was answered before; they decide where the message quoted at the first
level is missing, so a thread holds together without it. Messages joined
in this way make a conversation, told in the order of their ids and without the
quotations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.common import per_row, run_hashes, text_or_empty
from vaultline.llm.components import connected_components
from vaultline.llm.running import running
from vaultline.session import materialize

#: Stands for the length of a passage quoted as a whole: more than any run of lines.
WHOLE = 1 << 30


def quote_level(line: str) -> tuple[int, str]:
    """How often a line is quoted, and the line without its marks: ``> > a`` gives (2, 'a')."""
    level, rest = 0, line.lstrip()
    while rest.startswith(">"):
        level, rest = level + 1, rest[1:].lstrip()
    return level, rest if level else line


def parse(text: str) -> tuple[str, list[int], list[list[int]]]:
    """A message's own text, the hashes of its own lines and of those it quotes, level by level.

    Lines are compared in lower case with single spaces; lines without a word are
    not compared.
    """
    own, levels = [], {0: []}
    for line in text.split("\n"):
        level, bare = quote_level(line)
        if level == 0:
            own.append(line)
        if words := bare.lower().split():
            levels.setdefault(level, []).append(xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63))
    wrote = levels.pop(0)
    return "\n".join(own).strip("\n"), wrote, [levels[level] for level in sorted(levels)]


def passage_hash(lines: list[int]) -> int | None:
    """One hash for all given lines in their order; None where there are none."""
    return xxhash.xxh64_intdigest(np.array(lines, np.int64).tobytes(), WHOLE) - (1 << 63) if lines else None


def parse_passages(text: str) -> tuple[str, list[int], list[list[int]], int | None, int | None]:
    """What ``parse`` gives, and the hashes of all own lines and of all lines of the first level quoted."""
    own, wrote, quotes = parse(text)
    return own, wrote, quotes, passage_hash(wrote), passage_hash(quotes[0]) if quotes else None


def line_runs(lengths: set[int]) -> Callable[[list[int], list[list[int]]], tuple[list[dict], list[dict]]]:
    """A function from the lines a message wrote and quotes to the runs of either.

    Runs have the given lengths and all powers of two, and there is one of all lines.
    Each has ``run``, ``length``, ``level`` and ``most``: whether it makes up more than half
    of the level's lines.
    """
    def runs(lines: list[int], level: int) -> list[dict]:
        if not lines:
            return []
        hashes = np.array(lines, np.int64).view(np.uint64)
        wanted = {n for n in lengths if n <= len(lines)} | {1 << i for i in range(len(lines).bit_length())}
        found = [{"run": run, "length": n, "level": level, "most": 2 * n > len(lines)} for n in sorted(wanted)
                 for run in np.unique(run_hashes(hashes, n)).view(np.int64).tolist()]
        return [*found, {"run": passage_hash(lines), "length": WHOLE, "level": level, "most": True}]

    return lambda wrote, quotes: (runs(wrote, 0), [run for level, lines in enumerate(quotes, 1) for run in runs(lines, level)])


def latest_writers(rows: DataFrame) -> DataFrame:
    """The rows that quote (``wrote`` is 0), with ``source``: the latest earlier message that wrote their ``run``.

    Found without gathering a run's messages. Rows whose run nobody wrote before are left out.
    """
    both = rows.withColumn("writer", F.when(F.col("wrote") == 1, F.col("message_id")).otherwise(-1))
    return (running(both, "run", ["message_id", "wrote"], "writer", "source", largest=True)
            .where("wrote = 0 and source >= 0 and source < message_id"))


def parents_by_runs(parsed: DataFrame, lengths: set[int]) -> DataFrame:
    """``message_id`` and ``parent_id`` for messages that quote a part of what an earlier one wrote."""
    run = pa.list_(pa.struct([("run", pa.int64()), ("length", pa.int64()), ("level", pa.int32()), ("most", pa.bool_())]))
    kind = "array<struct<run: long, length: long, level: int, most: boolean>>"
    runs = materialize(parsed.select("message_id", "wrote", "quotes").mapInArrow(
        per_row(line_runs(lengths), pa.schema([("message_id", pa.int64()), ("wrote", run), ("quotes", run)]), keep=1),
        f"message_id long, wrote {kind}, quotes {kind}"), "runs")
    side = lambda column, wrote: runs.select("message_id", F.inline(column)).withColumn("wrote", F.lit(wrote).cast("long"))
    votes = (latest_writers(side("wrote", 1).union(side("quotes", 0)))
             .groupBy("message_id", "source", "length", "level", "most").agg(F.count(F.lit(1)).alias("runs")))
    # The first level of which more than half is found; where there is none, the longest run of any.
    best = F.struct("most", F.when(F.col("most"), -F.col("level")), "length", "runs", -F.col("level"), "source")
    return votes.groupBy("message_id").agg(F.max_by("source", best).alias("parent_id"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """All messages in the conversations that their quotations make.

    Returns ``conversation_id`` (the smallest message_id in it), ``position`` (from
    0), ``message_id``, ``parent_id`` (NULL where nothing earlier is quoted) and
    ``text`` without quotations. ``messages`` has ``message_id`` (long, ascending
    in time) and ``text``. A NULL text is empty; rows without an id are left out;
    a repeated id counts once, with its first text in order.
    """
    schema = pa.schema([("message_id", pa.int64()), ("own", pa.string()), ("wrote", pa.list_(pa.int64())),
                        ("quotes", pa.list_(pa.list_(pa.int64()))), ("passage", pa.int64()), ("answered", pa.int64())])
    unique = (messages.select(F.col("message_id").cast("long").alias("message_id"), text_or_empty().alias("text"))
              .where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text")))
    parsed = materialize(unique.mapInArrow(
        per_row(parse_passages, schema, keep=1),
        "message_id long, own string, wrote array<long>, quotes array<array<long>>, passage long, answered long"), "messages")
    side = lambda column, wrote: parsed.where(F.col(column).isNotNull()).select(
        "message_id", F.col(column).alias("run"), F.lit(wrote).cast("long").alias("wrote"))
    parents = materialize(latest_writers(side("passage", 1).union(side("answered", 0)))
                          .select("message_id", F.col("source").alias("parent_id")), "parents")
    # A passage found whole settles what is answered; only the other quotations are looked up by their parts.
    partial = parsed.join(parents, "message_id", "left").withColumn(
        "quotes", F.when(F.col("parent_id").isNull(), F.col("quotes")).otherwise(F.array().cast("array<array<long>>")))
    # Few numbers, whatever the table: how many lines such messages quote.
    lengths = {n for n, in partial.select(F.explode("quotes").alias("lines")).select(F.size("lines")).distinct().collect()}
    if lengths:
        parents = materialize(parents.union(parents_by_runs(partial, lengths)), "parents")
    parts = connected_components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    least = parts.groupBy("root").agg(F.min("node").alias("conversation_id"))
    threads = parts.join(least, "root").select(F.col("node").alias("message_id"), "conversation_id")
    placed = running(parsed.select("message_id", "own").join(threads, "message_id", "left").join(parents, "message_id", "left").select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"), "message_id", "parent_id",
        F.col("own").alias("text"), F.lit(1).cast("long").alias("one")), "conversation_id", ["message_id"], "one", "position")
    return placed.select("conversation_id", "position", "message_id", "parent_id", "text")
