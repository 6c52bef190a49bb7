"""Quality rules for web text, judged line by line, in DataFrame functions only.

First every line is tested: does it end like a sentence, is it a row of links,
is it boilerplate? Lines that fail are removed. A document is rejected when it
loses too much of its text this way, or when it is very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import read_table, text_or_empty

#: White space between words: space and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
#: A document may lose this share of its characters with failed lines.
MAX_LOST_PERCENT = 50
#: A line of so many words needs punctuation at its end; shorter ones may be headings.
SENTENCE_WORDS = 10
#: Navigation: this share of a line's words are separators between links.
SEPARATORS_PERCENT = 20
#: Marks that end sentences (or clauses, before a list), by script, as a regular expression's character class.
SENTENCE_ENDS = (r".!?:;\u2026\u203c\u203d\u2047-\u2049"  # Latin, Greek, Cyrillic, Hebrew
                 r"\u3002\uff01\uff0e\uff1a\uff1b\uff1f\uff61"  # Chinese, Japanese
                 r"\u061b\u061f\u06d4\u0700-\u0702"  # Arabic, Urdu, Syriac
                 r"\u0964\u0965"  # Devanagari and other scripts of India
                 r"\u0589\u0f0d\u0f0e\u104a\u104b\u1362\u1367\u1368\u17d4\u17d5\u1803\u1809")  # Armenian, Tibetan, Burmese, Ethiopic, Khmer, Mongolian
#: Phrases of cookie notices, menus and page footers, in lower case.
BOILERPLATE = ("javascript", "lorem ipsum", "cookie policy", "use of cookies", "privacy policy", "terms of use",
               "terms of service", "all rights reserved")
#: One such phrase condemns a line of up to so many words, two a line twice as long:
#: prose may mention a privacy policy.
BOILERPLATE_WORDS = 10


def words_of(text: Column) -> Column:
    """The words of a text as an array."""
    return F.array_remove(F.split(text, SPACE), "")


def failed_line(line: Column, boilerplate: Sequence[str] = BOILERPLATE) -> Column:
    """Whether a line breaks one of the line rules. A blank line breaks none."""
    words = F.size(words_of(line))
    ends = line.rlike(rf"""[{SENTENCE_ENDS}]["'\u201d\u2019\u00bb)\]]*[\x20\x09-\x0D]*$""")
    separators = F.size(F.split(line, r"(?<=[\x20\x09-\x0D])[|>\u00bb\u2022\u00b7/]+(?=[\x20\x09-\x0D]|$)")) - 1
    phrases = reduce(add, (F.lower(line).contains(phrase).cast("int") for phrase in boilerplate), F.lit(0))
    # Signs hung on words and shouted words are advertising or noise.
    noise = F.size(F.split(line, r"[#*$%&|<>]{2,}|\p{Lu}!!")) - 1
    return (((words >= SENTENCE_WORDS) & ~ends)
            | ((separators > 1) & (separators * 100 >= words * SEPARATORS_PERCENT))
            | ((noise > 0) & (noise * 100 >= words * SEPARATORS_PERCENT))
            | ((phrases > 0) & (words <= phrases * BOILERPLATE_WORDS)))


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words in windows of five that occur twice or more.

    Windows are hashed and sorted with their places, so equal ones become
    neighbours. Texts without a repeated window, which is most, skip the sorting.
    """
    size = F.lit(REPEAT_WINDOW)
    frame = frame.withColumn("_windows", F.when(
        F.size("_words") >= size,
        F.transform(F.sequence(F.lit(1), F.size("_words") - size + 1), lambda i: F.xxhash64(F.slice("_words", i, REPEAT_WINDOW))))
        .otherwise(F.array().cast("array<bigint>")))
    frame = frame.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
        .otherwise(F.array().cast("array<struct<h: bigint, at: int>>")))
    near = lambda i: F.get(F.col("_sorted"), i)["h"]
    frame = frame.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: F.coalesce(x["h"] == near(i + 1), F.lit(False)) | F.coalesce(x["h"] == near(i - 1), F.lit(False))),
        lambda x: x["at"])))
    # Each window adds the words up to the next one, five at most.
    added = F.transform("_places", lambda at, i: F.least(size, F.coalesce(F.get(F.col("_places"), i + 1) - at, size)))
    return frame.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x))


def judge(docs: DataFrame, boilerplate: Sequence[str] = BOILERPLATE) -> DataFrame:
    """``doc_id``, the counts behind the rules, ``base_failed``, ``kept_text`` and ``kept``.

    ``kept_text`` is the text without its failed lines; ``lost_percent`` is the
    share of characters that went. ``kept`` is false for documents that fail the
    base rules (fewer than 10 words, or over 20 % of them in repeated windows) or
    lose more than half. A NULL text has no words and so is not kept. ``boilerplate``
    holds phrases in lower case that mark notices and page footers.
    """
    frame = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("_text"))
    frame = frame.withColumns({
        "_words": words_of(F.col("_text")),
        "_lines": F.split("_text", "\n"),
    })
    frame = _repeated_words(frame).withColumns({
        "_full": F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "_good": F.filter("_lines", lambda line: ~failed_line(line, boilerplate)),
    })
    without = lambda signs: F.length(F.translate("_text", signs, ""))
    frame = frame.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length("_text") - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.array_join("_good", "\n").alias("kept_text"), F.length("_text").alias("_length"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.when(F.col("_length") > 0, 100.0 * (F.col("_length") - F.length("kept_text")) / F.col("_length")).otherwise(0.0)
    return (frame.withColumns({"base_failed": failed, "lost_percent": lost})
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= MAX_LOST_PERCENT)).drop("_length"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    return judge(read_table(spark, data_dir, "documents")).drop("kept_text")
