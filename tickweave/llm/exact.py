"""Exact duplicates by progressive refinement.

Texts are equal when they match after deleting ASCII white space; NULL is the empty
text. Documents are grouped by the length of that normal form and, within a length, by
a hash of its first characters; one shuffle of counts does both. Only groups that still
have two members go on to a hash of the full content, and only those rows are grouped
by it.

Which groups survive is passed to the second reading as a bitmap of a fixed number of
bits, so it can be broadcast at any corpus size. Groups that share a bit with a
survivor are hashed needlessly, which changes no result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.stage import staged

SPACES = " \t\n\x0b\x0c\r"
PREFIX = 256
BITMAP_WORDS = 1 << 17


def normal_form(text: str = "text") -> Column:
    """The text without ASCII white space; empty for NULL."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES,
                  F.coalesce(F.col(text), F.lit("")))


def _bit(length: str, prefix: str) -> tuple[Column, Column]:
    place = F.xxhash64(length, prefix)
    return (place.bitwiseAND(BITMAP_WORDS - 1).cast("int"),
            F.shiftrightunsigned(place, 58).cast("int"))


def refined(docs: DataFrame) -> DataFrame:
    """Add ``_normal`` and ``_survives``: whether the text may have a copy."""
    keyed = docs.withColumn("_normal", normal_form()).withColumns({
        "_length": F.length("_normal"), "_prefix": F.xxhash64(F.left("_normal", F.lit(PREFIX)))})
    left = keyed.groupBy("_length", "_prefix").count().where("count > 1")
    word, bit = _bit("_length", "_prefix")
    bitmap = left.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = keyed.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bitmap), "_word", "left")
    return (found.withColumn("_survives", F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False)))
            .drop("_length", "_prefix", "_word", "_bit", "_bits"))


def exact_duplicates(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """One row per document (``doc_id``, ``text``): which of its equals stays.

    ``keep_id`` is the document with the most characters before normalising, then the
    smallest id; ``group_size`` counts the equal rows. ``text_sha256`` is NULL for
    documents without a possible copy, unless ``hash_all``. Rows that share both id and
    text share their verdict.
    """
    full = F.sha2("_normal", 256)
    rows = staged(refined(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "_survives",
        (full if hash_all else F.when(F.col("_survives"), full)).alias("text_sha256")), "text-hashes")
    groups = (rows.where("_survives").groupBy("text_sha256")
              .agg(F.count("*").alias("group_size"),
                   F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id")).alias("best"))
              .where("group_size > 1"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with exactly one row for each text, all columns unchanged.

    Of equal texts the row with the most characters stays, then the smallest id.
    Documents without a possible copy are not shuffled; copies are combined before
    the shuffle, so a text with any number of copies stays small.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = refined(docs.select(row, "doc_id", "text"))
    order = F.struct(-F.coalesce(F.length("text"), F.lit(0)), "doc_id", F.xxhash64("text"))
    kept = (marked.where("_survives").groupBy(F.sha2("_normal", 256))
            .agg(F.min_by("row", order).alias("row")).select("row.*"))
    return marked.where("NOT _survives").select("row.*").unionByName(kept)
