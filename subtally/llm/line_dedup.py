"""Remove lines that repeat an earlier line, word for word or nearly.

Lines are compared as sets of words. Lines of the same set are grouped first.
An exact set-similarity join then finds sets with a Jaccard similarity of
``threshold`` or more: the words of a line are ordered from rare to frequent,
two similar lines must share one of their first words (the prefix), have similar
sizes, and have enough words left after the shared one. What passes these
filters is compared in full. All of it is DataFrame functions.

Only prefixes are stored and shuffled, some of their words at a time. The few
lines that are compared in full are read from the texts again.

A line needs only one earlier line like it. For every word of its prefix, the
earliest line of its size and the most repeated line are looked at, and the
nearest of all these is compared with it. That settles nearly all members of a
large group of copies at one comparison each. Only lines that are still open are
then joined with all earlier ones, of which the nearest is again compared first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from subtally.llm.storage import discard, stored

THRESHOLD = 0.8
_PARTS = 3  # of the prefix words; one is joined after another
_SLOTS = 1 << 16
_MAPS = ["bits", "bits_1", "bits_2", "bits_3"]
_SKETCH = ["first", "size", *_MAPS, "at"]
_BROADCAST_ROWS = 500_000
_LONG_LINE = 64  # words, from which on one map of 64 bits is too full to tell lines apart


def dedup_lines(docs: DataFrame, threshold: float = THRESHOLD, count_as: str | None = "lines_removed") -> DataFrame:
    """``docs`` with the later ones of similar lines taken out of ``text``, and their number in the column ``count_as``.

    A line goes if an earlier line (by ``doc_id``, then place) has the same
    words or is similar, even where that one goes too. Words are what stands
    between spaces, so a line in a script without spaces is one word. Blank
    lines stay, as they part paragraphs. A document that loses all lines keeps
    its row with an empty text. A null text stays null. Rows without a
    ``doc_id`` are left as they are, and rows that share one lose the lines at
    the same places. A column of ``docs`` that is called ``count_as`` is
    replaced; with None there is no such column.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    size = F.size("words")
    prefix = F.slice(_rare_first(F.col("words"), _frequencies(known)), 1, size - F.ceil(size * F.lit(threshold)).cast("int") + 1)
    sketches = stored(_lines(known).select("place", _words("content").alias("words")).select(
        "place", *_codes(), F.struct(size.alias("size"), *_maps(F.col("words")), prefix.alias("prefix")).alias("sketch")), "sketches")
    lines = stored(sketches.groupBy("code", "check").agg(
        F.min("place").alias("first"), F.any_value("sketch").alias("sketch"), F.count("*").alias("places")), "lines")
    places = stored(sketches.select("place", "code", "check"), "places")
    discard(sketches)
    near = later_lines(lines, known, threshold).distinct().withColumn("near", F.lit(True))
    repeated = lines.select("code", "check", "first", "places").join(near, "first", "left").where("near or places > 1")
    removed = stored(places.join(repeated, ["code", "check"]).where("near or place != first").groupBy(
        F.col("place.doc_id").alias("removed_from")).agg(F.collect_set("place.line").alias("removed")), "removed")
    discard(places, lines)

    rows = docs.select(F.struct("*").alias("row")).join(_small(removed), F.col("row.doc_id") == F.col("removed_from"), "left")
    all_lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get(all_lines, at)), "\n"))
    columns = [text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns if name != count_as]
    if count_as:
        columns.append(F.when(F.col("row.text").isNull() | F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias(count_as))
    return rows.select(*columns)


def later_lines(lines: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The ``first`` places of the lines to which an earlier one is similar; ``lines`` holds each set of words in ``docs`` once."""
    def sides(rows: DataFrame, part: int, side: str) -> DataFrame:
        words = _prefix_words(rows).where(F.col("token") % _PARTS == part)
        return words.withColumnsRenamed({name: f"{name}_{side}" for name in _SKETCH})

    def tried(part: int) -> DataFrame:
        line = F.struct(*[F.col(f"{name}_b").alias(name) for name in _SKETCH])
        rows = sides(lines, part, "b").select(
            "*", F.min(line).over(W.partitionBy("token", "size_b")).alias("earliest"),
            F.min(F.struct(-F.col("places"), line.alias("line"))).over(W.partitionBy("token")).getField("line").alias("repeated"))
        rows = rows.select("*", *[F.col(one).getField(name).alias(f"{name}_{one}") for one in ("earliest", "repeated") for name in _SKETCH])
        return _nearest(rows.select(F.col("first_b").alias("b"), F.least(*[_likely(one, threshold) for one in ("earliest", "repeated")]).alias("near")))

    parts = [stored(tried(part), "tried") for part in range(_PARTS)]
    settled = _verified(_nearest(reduce(DataFrame.union, parts)), lines, docs, threshold)
    discard(*parts)
    still_open = lines.join(_small(settled), "first", "left_anti")
    parts = [stored(sides(lines, part, "a").drop("places").join(sides(still_open, part, "b").drop("places"), "token").select(
        F.col("first_b").alias("b"), _likely("a", threshold).alias("near")).where("near is not null").distinct(), "pairs") for part in range(_PARTS)]
    pairs = reduce(DataFrame.union, parts)
    closest = _verified(_nearest(pairs), lines, docs, threshold)
    others = pairs.join(_small(closest.withColumnRenamed("first", "b")), "b", "left_anti")
    found = settled.union(closest).union(_verified(others, lines, docs, threshold))
    discard(*parts)
    return found


def _prefix_words(lines: DataFrame) -> DataFrame:
    """A row for each word (``token``) in the prefix of a line, and its place ``at`` there."""
    return lines.select("first", "places", "sketch.size", *[f"sketch.{name}" for name in _MAPS], F.posexplode("sketch.prefix").alias("at", "token"))


def _likely(other: str, threshold: float) -> Column:
    """For a line ``b`` and an ``other`` with the same prefix word: in how many bits they differ, and the place of the other.

    Null if the other is not earlier, or if the filters tell that the two are not similar.
    """
    size_a, size_b = F.col(f"size_{other}"), F.col("size_b")
    sizes = size_a + size_b
    shared = F.least(size_a - F.col(f"at_{other}"), size_b - F.col("at_b"))  # from this word on
    whole, *quarters = (F.col(f"{name}_{other}").bitwiseXOR(F.col(f"{name}_b")) for name in _MAPS)
    quarters.append(reduce(Column.bitwiseXOR, quarters, whole))
    differing = F.when(F.least(size_a, size_b) < _LONG_LINE, F.bit_count(whole)).otherwise(sum(map(F.bit_count, quarters), F.lit(0)))
    return F.when(
        (F.col(f"first_{other}") < F.col("first_b"))
        & (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * threshold)
        & (shared * (1 + threshold) >= sizes * threshold - 1e-9)
        & (differing * (1 + threshold) <= sizes * (1 - threshold) + 1e-9),
        F.struct(differing.alias("differing"), F.col(f"first_{other}").alias("a")))


def _nearest(pairs: DataFrame) -> DataFrame:
    """One pair for each ``b``, that which differs in the fewest bits."""
    return pairs.where("near is not null").groupBy("b").agg(F.min("near").alias("near"))


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, to be sent to all executors if they are few, so that a join with them does not shuffle the other side."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def _verified(pairs: DataFrame, lines: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The ``b`` of all pairs whose words are similar, as ``first``."""
    pairs = stored(pairs.select("near.a", "b").distinct(), "likely")
    places = stored(pairs.select(F.explode(F.array("a", "b")).alias("first")).distinct(), "compared")
    wanted = stored(lines.select("first", "code", "check").join(_small(places), "first", "left_semi"), "wanted")
    texts = docs.join(_small(wanted.select("first.doc_id").distinct()), "doc_id", "left_semi")
    found = _lines(texts).withColumnRenamed("place", "first").join(_small(places), "first", "left_semi").select("first", _words("content").alias("words"))
    words = stored(found.select("first", "words", *_codes()).join(wanted, ["first", "code", "check"]).dropDuplicates(
        ["first"]).select("first", "words"), "words")
    both = F.size(F.array_intersect("words_a", "words_b"))
    similar = stored(pairs.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b").where(
        both >= (F.size("words_a") + F.size("words_b") - both) * threshold).select(F.col("b").alias("first")).distinct(), "similar")
    discard(pairs, places, wanted, words)
    return similar


def _lines(docs: DataFrame) -> DataFrame:
    """The ``place`` (``doc_id``, ``line``) and ``content`` of all lines that are not blank."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(
        F.col("content").rlike(r"\S")).select(F.struct("doc_id", "line").alias("place"), "content")


def _words(content: str) -> Column:
    """The different words of a line, as hashes in ascending order."""
    return F.sort_array(F.array_distinct(F.transform(F.split(content, " "), lambda word: F.xxhash64(word))))


def _codes() -> list[Column]:
    """Two hashes that tell the ``words`` of one line from those of another."""
    return [F.xxhash64("words").alias("code"), F.xxhash64(F.lit(1), "words").alias("check")]


def _maps(words: Column) -> list[Column]:
    """Maps in which each word flips one bit: lines differ in at least as many words as their maps in bits.

    The first map is for all words. The others, for long lines only, are for a
    quarter of the words each, and all four together give that of the last quarter.
    """
    def flipped(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))

    def quarter(k: int) -> Column:
        return F.aggregate(words, none, lambda bits, word: F.when(word.bitwiseAND(F.lit(192)) == 64 * k, flipped(bits, word)).otherwise(bits))

    none = F.lit(0).cast("long")
    return [F.aggregate(words, none, flipped).alias(_MAPS[0]), *[
        F.when(F.size(words) >= _LONG_LINE, quarter(k)).otherwise(none).alias(_MAPS[k]) for k in (1, 2, 3)]]


def _slot(word: Column) -> Column:
    return word.bitwiseAND(F.lit(_SLOTS - 1)).cast("int")


def _frequencies(docs: DataFrame) -> Column:
    """How often texts hold a word, as the number of its binary digits: a constant with a number for each hash slot."""
    every = docs.select(F.explode(F.split(F.translate("text", "\n", " "), " ")).alias("word"))
    found = every.groupBy(_slot(F.xxhash64("word")).alias("slot")).count().toArrow()
    digits = ["0"] * _SLOTS
    for at, count in zip(found["slot"].to_pylist(), found["count"].to_pylist(), strict=True):
        digits[at] = str(count.bit_length())
    return F.split(F.lit(",".join(digits)), ",").cast("array<tinyint>")


def _rare_first(words: Column, frequencies: Column) -> Column:
    """A number for each word, in ascending order; frequent words have the larger numbers."""
    def number(word: Column) -> Column:
        return F.shiftleft(F.get(frequencies, _slot(word)).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(word, 8))
    return F.sort_array(F.transform(words, number))
