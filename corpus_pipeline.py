"""From raw documents to training sequences, in five stages.

Every stage takes (spark, docs, root), where ``docs`` is what the stage before kept and
``root`` holds the tables, among them ``labels``. All but the last return the columns of
``documents``. ``run`` applies them in order and stores each result before the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import exact, near, packing, quality, toxicity
from tickweave.llm.queries import vocabulary
from tickweave.llm.stage import staged


#: Texts that a Python worker gets at a time. They can be long, and Spark's default of
#: 10,000 would need hundreds of megabytes for each core.
BATCH_TEXTS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Run a stage with ``BATCH_TEXTS``, a setting that the session keeps."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        return stage(spark, docs, root)
    return run_stage


@in_small_batches
def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    counts = quality.text_counts("text").alias("counts")
    cutoffs = quality.fit_cutoffs(docs.select("doc_id", "lang", counts), labels)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return quality.judged(docs.select(row, "lang", counts), cutoffs).where("kept").select("row.*")


@in_small_batches
def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.3."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(model.score(toxicity.votes("text", model.mined)) < 0.3)


def one_of_equals(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact.without_copies(docs)


@in_small_batches
def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near.without_near_copies(docs)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, one row per piece."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("exact dedup", one_of_equals),
    ("near dedup", one_of_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
