"""The corpus operators over the standard tables, each as (spark, root) -> DataFrame.

``root`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet. Tokenizer files come
from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import (
    attribution, exact, lines, main_text, near, packing, pieces, quality, ranked_search, sharding, simhash, toxicity)
from tickweave.llm.stage import staged

BYTE_BPE = "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str = BYTE_BPE) -> str:
    """Path of a tokenizer file, the same on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences of at most 2048 ids, one row per piece."""
    return packing.pack(_table(spark, root, "documents"), vocabulary(), keep_ids=False)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return sharding.shard(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return _table(spark, root, "pages").select(
        "page_id", "url", main_text.main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its equals stays, and the hash of its text."""
    return exact.exact_duplicates(_table(spark, root, "documents"), hash_all=True)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out quarter."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity.votes("text", model.mined).alias("votes"))
            .select("doc_id", "held_out", model.score(F.col("votes")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    counted = staged(_table(spark, root, "documents").select(
        "doc_id", "lang", quality.text_counts("text").alias("counts")), "quality-counts")
    cutoffs = quality.fit_cutoffs(counted, _table(spark, root, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.judged(counted, cutoffs).select(
        "doc_id", *[f"counts.{name}" for name in names], "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near duplicates and whether it stays."""
    return near.near_duplicates(_table(spark, root, "documents")).drop("node")


def near_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every different line of the documents with its number of near copies."""
    return lines.near_lines(_table(spark, root, "documents")).drop("line")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    encoded = pieces.encode_checked("text", vocabulary(PIECE_BPE)).alias("encoded")
    return _table(spark, root, "documents").select("doc_id", encoded).select(
        "doc_id", F.size("encoded.ids").alias("n_ids"), "encoded.ids", "encoded.exact")


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of every line of every document, from one encoding per document."""
    parts = attribution.part_tokens("text", attribution.line_borders("text"), vocabulary())
    return _table(spark, root, "documents").select("doc_id", F.posexplode(parts).alias("line", "part")).select(
        "doc_id", "line", "part.*")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by rarity of their words."""
    return ranked_search.ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def fingerprint_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its SimHash fingerprint and its class of near duplicates."""
    return simhash.simhash_classes(_table(spark, root, "documents"))
