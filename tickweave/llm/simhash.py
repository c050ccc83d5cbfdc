"""Near duplicates by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits. Each is the majority of that bit over the hashes of a text's
runs of three words, so similar texts differ in few bits. Fingerprints within two bits
of each other are linked.

The bits are dealt into seven groups, numbered 1 to 7. Mask v keeps the groups whose
number has an odd number of bits in common with v. Whatever two groups hold the
differing bits of a pair, one mask keeps neither, so the pair is equal under it: no link
is missed, and only fingerprints that are equal under a mask are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import components
from tickweave.llm.stage import staged

RADIUS = 2
SEED = 42


def covering_masks(bits: int = 64, radius: int = RADIUS) -> list[int]:
    """Masks as signed integers; any ``radius`` bits are outside at least one of them."""
    groups = 2 ** (radius + 1) - 1
    masks = [sum(1 << bit for bit in range(bits) if (bit % groups + 1 & v).bit_count() % 2)
             for v in range(1, groups + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _majority(words: list[bytes], size: int, chunk: int = 1 << 15) -> int:
    """The bits set in more than half of the hashes of all runs of ``size`` words."""
    n_runs = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n_runs, chunk):
        runs = zip(*[words[start + i: min(start + chunk, n_runs) + i] for i in range(size)], strict=True)
        if len(words) < size:
            runs = [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n_runs).view(">i8")[0])


def fingerprint(text: str | Column, size: int = 3) -> Column:
    """The fingerprint of a text as a signed 64-bit integer.

    A-Z count as a-z and words end at ASCII white space. A text of fewer words than
    ``size`` has one run of all its words; one without words, or NULL, gets 0.
    """
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        def each() -> Iterator[int]:
            for text in texts.cast(pa.large_binary()):
                words = (text.as_py() or b"").lower().split()
                yield _majority(words, size) if words else 0
        return pa.array(each(), pa.int64())
    return run(text)


def close_links(prints: DataFrame, compared: int = 64) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits of each other.

    ``prints`` has one column ``node`` without repeats. The members of a bucket of up to
    ``compared`` are compared with each other. Those of a larger one are linked through
    the values that they reach by changing one bit: two fingerprints that reach the same
    value are at most two bits apart, and all such pairs do. Only the lowest
    fingerprint of each value is kept, so no bucket is ever gathered in one place.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("node").bitwiseAND(F.lit(mask)).alias("kept"))
                     for i, mask in enumerate(covering_masks())])
    keyed = prints.select("node", F.explode(keys).alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(keyed.join(buckets, "key"), "mask-buckets")
    small = members.where(F.col("n") <= compared).select("key", "node")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    pairs = (small.withColumnRenamed("node", "a").join(small.withColumnRenamed("node", "b"), "key")
             .where("a < b").where(near).select("a", "b"))
    changes = F.array(*[F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -1 << 63) for i in range(64)]])
    reached = (members.where(F.col("n") > compared).select("node").distinct()
               .select("node", F.explode(changes).alias("change"))
               .select("node", F.col("node").bitwiseXOR(F.col("change")).alias("value")))
    lowest = reached.groupBy("value").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionByName(reached.join(lowest, "value").where("a < node").select("a", F.col("node").alias("b")))


def simhash_classes(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``): its fingerprint and its class.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest id of the
    documents that a chain of linked fingerprints joins, the document itself included.
    NULL, empty and blank texts share the fingerprint 0. Documents without an id get a
    class too, but never name one unless the whole class lacks ids. Other columns are
    ignored.
    """
    rows = staged(docs.select("doc_id", fingerprint("text").alias("node")), "fingerprints")
    prints = staged(rows.groupBy("node").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    roots = components(close_links(prints.select("node")))
    rooted = prints.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(lowest, "root").select("node", "component_id")
    return rows.join(classes, "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
