"""Lines that differ from another line of the corpus by a few edits.

How many edits are allowed depends on the length of the shorter line. A line is cut into
``edits + 1`` segments. Whatever the edits are, one segment stays whole and lies at most
``edits`` characters off, so each line is looked up by the substrings at those places, for
every length that a partner can have. Most lines find nobody and are done.
The others are joined by these keys; candidates whose letter counts are too far apart are
dropped in the same join, and the rest are compared by an edit distance that keeps the cells
around the diagonal as the bits of one number. Equal lines
count as one line; the shortest lines have only equal partners, because a single edit would
turn them into anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.stage import staged

LETTERS = "etanisorhdlucmgw"


def _letter_counts(line: Column) -> Column:
    """Counts of sixteen frequent letters, each modulo 16, in one number."""
    packed = F.lit(0).cast("long")
    for letter in LETTERS:
        count = F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))
        packed = F.shiftleft(packed, 4).bitwiseOR(count.bitwiseAND(15).cast("long"))
    return packed


def _apart(a: Column, b: Column) -> Column:
    """Sum of the letter count differences; an edit changes it by at most 2."""
    def count(n: Column, i: int) -> Column:
        return F.shiftrightunsigned(n, 4 * i).bitwiseAND(15)

    def one(i: int) -> Column:
        gap = F.abs(count(a, i) - count(b, i))
        return F.least(gap, 16 - gap)
    return reduce(lambda x, y: x + y, [one(i) for i in range(len(LETTERS))])


def _segment(line: Column, length: Column, i: int, edits: int, shift: int = 0) -> Column:
    """Hash of segment ``i`` of a line of ``length``, read ``shift`` characters later."""
    start = F.floor(length * i / (edits + 1)).cast("int")
    size = F.floor(length * (i + 1) / (edits + 1)).cast("int") - start
    return F.xxhash64(F.lit(i), length, F.substring(line, start + shift + 1, size))


def _segments(line: Column, length: Column, edits: int) -> list[Column]:
    return [_segment(line, length, i, edits) for i in range(edits + 1)]


def _lookups(line: Column, length: Column, edits: int, least: int = 0) -> list[Column]:
    """Keys of partners that are ``least`` to ``edits`` characters shorter.

    The line's own segments are left out.
    """
    keys = []
    for shorter in range(least, edits + 1):
        for i in range(edits + 1):
            left, right = i, edits - i
            for shift in range(max(-left, shorter - right), min(left, shorter + right) + 1):
                if shorter or shift:
                    keys.append(_segment(line, length - shorter, i, edits, shift))
    return keys


def _keys(line: Column, length: Column, classes: Sequence[tuple[int, int]]) -> Column:
    """The line's own segments, then the keys of other partners of equal or smaller length."""
    found = F.array().cast("array<bigint>")
    below = 0
    for shortest, edits in classes:
        keys = _segments(line, length, edits) + _lookups(line, length, edits)
        # Partners in the class below are cut into that class's segments.
        border = _lookups(line, length, below, 1) if below else []
        found = (F.when(length >= shortest + below, F.array(*keys))
                 .when(length >= shortest, F.array(*keys, *border)).otherwise(found))
        below = edits
    return found


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def edit_distance_within(short: Column, long: Column, edits: int) -> Column:
    """Edit distance of two texts, the shorter first; any number above ``edits`` if it is larger.

    Neighbouring cells of the distance table differ by at most 1. For each character of
    ``short``, two numbers hold where the cells up to ``edits`` beside the diagonal rise and fall
    downwards; additions carry a change through all of them at once. ``edits`` is 30 at most, and
    no text may be NULL.
    """
    width = 2 * edits + 1
    band = (1 << width) - 1

    def matches(letters: Column, letter: Column, at: Column) -> Column:
        """The places around the diagonal where ``long`` has the letter."""
        return reduce(Column.bitwiseOR, [
            F.when(F.get(letters, at + (place - edits)) == letter, F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
            for place in range(width)])

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        return F.struct(rises.cast("long").alias("rises"), falls.cast("long").alias("falls"),
                        distance.cast("int").alias("distance"))

    def step(before: Column, same: Column) -> Column:
        carried = (same.bitwiseAND(before.rises) + before.rises).bitwiseXOR(before.rises)
        free = carried.bitwiseOR(same).bitwiseOR(before.falls).bitwiseAND(F.lit(band))  # as low as up and left of it

        def column(free: Column) -> Column:
            up = before.falls.bitwiseOR(F.bitwise_not(free.bitwiseOR(before.rises)))  # higher than to its left
            down = free.bitwiseAND(before.rises)
            below = F.shiftright(free, 1)
            return state(down.bitwiseOR(F.bitwise_not(below.bitwiseOR(up))).bitwiseAND(F.lit(band)),
                         below.bitwiseAND(up).bitwiseAND(F.lit(band)),
                         before.distance + 1 - F.shiftright(free, edits).bitwiseAND(F.lit(1)))
        return _let(free, column)
    start = state(F.lit(band - (1 << edits) + 1), F.lit(0), F.lit(0))

    def last(end: Column) -> Column:
        """From the diagonal down to the end of the longer text."""
        more = F.least(F.length(long) - F.length(short), F.lit(edits + 1))
        rest = F.shiftleft(F.call_function("shiftleft", F.lit(1).cast("long"), more) - 1, edits)
        return end.distance + F.bit_count(end.rises.bitwiseAND(rest)) - F.bit_count(end.falls.bitwiseAND(rest))

    def letters_of(text: Column) -> Column:
        return F.array_remove(F.split(text, ""), "")
    masks = _let(letters_of(long), lambda letters: F.transform(
        letters_of(short), lambda letter, at: matches(letters, letter, at)))
    return F.aggregate(masks, start, step, last)


def near_lines(docs: DataFrame, classes: Sequence[tuple[int, int]] = ((8, 1), (24, 2))) -> DataFrame:
    """One row per different line (``line_id``, ``line``) of ``text``.

    ``classes`` holds lengths in ascending order, each with the edits allowed from there
    on; a pair has those of its shorter line. ``copies`` counts a line's occurrences,
    ``n_links`` the other lines within the allowed edits, and ``first_link`` is the
    smallest id among those and itself. Lines without a character are left out; NULL
    texts have none.
    """
    def allowed(size: Column) -> Column:
        return reduce(lambda below, c: F.when(size >= c[0], c[1]).otherwise(below), classes, F.lit(0))
    rows = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
    lines = staged(rows.groupBy(F.xxhash64("line").alias("line_id"))
                   .agg(F.any_value("line").alias("line"), F.count("*").alias("copies")), "lines")
    line, length = F.col("line"), F.length("line")
    long = lines.where(length >= classes[0][0])
    segments = reduce(lambda below, c: F.when(length >= c[0], F.array(*_segments(line, length, c[1])))
                      .otherwise(below), classes, F.array().cast("array<bigint>"))
    buckets = (long.select(F.explode(segments).alias("key"), "line_id")
               .groupBy("key").agg(F.count("*").alias("n"), F.min("line_id").alias("first")))
    hits = staged(long.select(F.posexplode(_keys(line, length, classes)).alias("at", "key"),
                              F.col("line_id").alias("b"), allowed(length).alias("edits"))
                  .join(buckets, "key").where("n > 1 OR first <> b")
                  .select("key", "b", (F.col("at") <= F.col("edits")).alias("own"), "n", "first"), "line-hits")
    members = (hits.where("own AND n > 1").select("key", F.col("b").alias("a"))
               .unionByName(hits.where("n = 1").select("key", F.col("first").alias("a"))).distinct())
    found = hits.select(F.col("b").alias("line_id")).unionByName(members.select(F.col("a").alias("line_id")))
    alike = staged(long.join(found.distinct(), "line_id", "left_semi").select(
        "line_id", "line", length.alias("size"), _letter_counts(line).alias("letters")), "alike-lines")

    def traits(side: str) -> DataFrame:
        return alike.select(F.col("line_id").alias(side), F.col("size").alias(f"size_{side}"),
                            F.col("letters").alias(f"of_{side}"))
    once = (F.col("size_a") < F.col("size_b")) | (F.col("a") < F.col("b"))
    pairs = (members.join(traits("a"), "a").join(hits.select("key", "b").join(traits("b"), "b"), "key")
             .where((F.col("a") != F.col("b")) & once
                    & (_apart(F.col("of_a"), F.col("of_b")) <= 2 * allowed(F.col("size_a"))))
             .select("a", "b").distinct())
    close = staged(pairs.join(alike.select(F.col("line_id").alias("a"), line.alias("line_a")), "a")
                   .join(alike.select(F.col("line_id").alias("b"), line.alias("line_b")), "b")
                   .where(edit_distance_within(F.col("line_a"), F.col("line_b"), classes[-1][1])
                          <= allowed(F.length("line_a"))).select("a", "b"), "line-links")
    links = (close.unionByName(close.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .groupBy(F.col("a").alias("line_id")).agg(F.count("*").alias("n_links"), F.min("b").alias("lowest")))
    return lines.join(links, "line_id", "left").select(
        "line_id", "line", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.least("line_id", "lowest").alias("first_link"))
