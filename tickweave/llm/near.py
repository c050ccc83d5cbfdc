"""Near duplicates by weighted MinHash of word shingles.

A text is the multiset of its runs of five words, and two texts are near duplicates if
the weighted Jaccard similarity of these multisets is at least 0.8. Signatures come from
throwing darts: each unit of weight of a shingle owns a line of ranks on which hashing
places darts at random, one per unit of length on average. Every dart belongs to one of
the signature's coordinates, and the dart of lowest rank is that coordinate's value. Two
texts agree in a coordinate with a probability equal to their similarity. Ranks are read
in growing cells until every coordinate has a dart, so the work for a signature is the
number of shingles plus the number of darts, not their product.

Coordinates are joined in bands. Texts that share a band are compared by their whole
multisets, in groups of bounded size, and each group returns only a spanning forest of
the links it finds. Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tickweave.llm import textscan
from tickweave.llm.components import components
from tickweave.llm.stage import staged

#: Borders of the rank cells: doubling up to 1/2, then steps of 1/2.
CELLS = np.concatenate([[0], 2.0 ** np.arange(-5, -1), np.arange(1, 8001) / 2])
#: Chance that a cell of width w has at most 0, 1, 2, ... darts, by cell.
_WIDTH = np.diff(CELLS)
_TERMS = np.cumprod(np.vstack([np.exp(-_WIDTH), *[_WIDTH / i for i in range(1, 12)]]), axis=0)
AT_MOST = np.cumsum(_TERMS, axis=0)
UNIT = 2.0 ** -53


@dataclass(frozen=True)
class Banding:
    """``bands`` keys of ``rows`` coordinates each; at similarity 0.8 the chance that a
    pair shares no band is (1 - 0.8**rows)**bands, 5 in a million by default."""

    bands: int = 40
    rows: int = 6


def _uniform(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(11)).astype(np.float64) * UNIT


def signature(units: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for a non-empty set of hashes."""
    values, empty = np.zeros(size, np.uint64), np.ones(size, bool)
    first, darts = 0, size * (np.log(size) + 1)
    while empty.any():
        last = int(np.searchsorted(CELLS, CELLS[first] + darts / len(units)))
        cells = np.arange(first, min(max(last, first + 1), len(_WIDTH)))
        if not len(cells):
            break  # practically impossible; the coordinate keeps the value 0
        h = textscan.mixed(units[None, :] + (cells[:, None] + 1).astype(np.uint64)
                           * np.uint64(textscan.BASE))
        chance = _uniform(h)
        ranks, hashes = [], []
        for i in range(len(AT_MOST)):
            hit = chance > AT_MOST[i, cells][:, None]
            if not hit.any():
                break
            dart = textscan.mixed(h[hit] + np.uint64(i + 1))
            cell = np.broadcast_to(cells[:, None], hit.shape)[hit]
            ranks.append(CELLS[cell] + _WIDTH[cell] * _uniform(dart))
            hashes.append(textscan.mixed(dart + np.uint64(1)))
        if ranks:
            dart = np.concatenate(hashes)[np.argsort(-np.concatenate(ranks))]
            place = (dart % np.uint64(size)).astype(np.int64)
            new = np.zeros(size, np.uint64)
            new[place] = dart  # the last one written has the lowest rank
            fresh = empty & (np.bincount(place, minlength=size) > 0)
            values[fresh] = new[fresh]
            empty &= ~fresh
        first, darts = int(cells[-1]) + 1, size
    return values


def shingle_units(block: textscan.Block, size: int = 5) -> list[np.ndarray]:
    """Per text, one hash for each shingle and each time it occurs.

    A text of fewer words than ``size`` has one shingle of all its words.
    """
    starts, ends, bounds = block.words()
    words = block.hashes(starts, ends)
    hashes, first = textscan.windows(words, bounds, size)
    text = np.searchsorted(bounds, first, "right") - 1
    keys = hashes ^ textscan.mixed(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    run = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])[: len(order)]
    place = np.arange(len(order))
    times = place - np.maximum.accumulate(np.where(run, place, 0))
    units = np.empty(len(order), np.uint64)
    units[order] = textscan.mixed(hashes[order] + times.astype(np.uint64) * np.uint64(textscan.BASE))
    parts = np.split(units, np.searchsorted(text, np.arange(1, len(block))))
    for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size)):
        total = np.zeros(1, np.uint64)
        for word in words[bounds[i]: bounds[i + 1]]:
            total = total * np.uint64(textscan.BASE) + word
        parts[i] = textscan.mixed(total)
    return parts


def signed(text: str, banding: Banding) -> Column:
    """Band keys and shingle hashes of each text; no keys for a text without words."""
    shape = StructType([StructField("bands", ArrayType(LongType())), StructField("units", BinaryType())])

    @F.arrow_udf(shape)
    def run(texts: pa.Array) -> pa.Array:
        bands, units = [], []
        salt = textscan.mixed(np.arange(1, banding.bands + 1, dtype=np.uint64))
        for block in textscan.blocks(texts):
            for own in shingle_units(block):
                units.append(np.sort((own >> np.uint64(32)).astype(np.uint32)).tobytes())
                if not len(own):
                    bands.append([])
                    continue
                rows = signature(own, banding.bands * banding.rows).reshape(banding.bands, banding.rows)
                key = salt.copy()
                for column in rows.T:
                    key = textscan.mixed(key * np.uint64(textscan.BASE) + column)
                bands.append(key.view(np.int64))
        return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())),
                                           pa.array(units, pa.binary())], names=["bands", "units"])
    return run(text)


def similar_pairs(units: list[np.ndarray], stray: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links that join the members of a group; of each pair at least one is a stray.

    Intersections are counted through the lists of members per shingle. Members that are
    already joined are not linked again.
    """
    root = list(range(len(units)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    size = np.array([len(u) for u in units])
    owner = np.repeat(np.arange(len(units)), size)
    _, shingle = np.unique(np.concatenate(units), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    owners, start = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    ends = np.cumsum(size)
    for i in np.flatnonzero(stray):
        own = shingle[ends[i] - size[i]: ends[i]]
        shared = np.bincount(np.concatenate([owners[start[s]: start[s + 1]] for s in own]),
                             minlength=len(units))
        for j in np.flatnonzero(shared >= least * (size + size[i] - shared) - 1e-9):
            a, b = find(int(i)), find(int(j))
            if a != b:
                root[a] = b
                yield int(i), int(j)


def _compare(least: float) -> object:
    """Compare the members of each group in a partition sorted by group."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(group: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes = {node: (units, stray) for node, units, stray in group}
        if len(nodes) > 1:
            units = [np.frombuffer(u, np.uint32) for u, _ in nodes.values()]
            names = list(nodes)
            for i, j in similar_pairs(units, np.array([s for _, s in nodes.values()]), least):
                yield names[i], names[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, *member in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key != current:
                    found += links(group)
                    current, group = key, []
                group.append(tuple(member))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                 schema=schema)
        if found := list(links(group)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                             schema=schema)
    return run


def _linked(members: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """Links (a, b) found within the groups of ``members`` (grouped, node, stray)."""
    rows = members.join(units, "node").select(F.xxhash64("grouped").alias("group"), "node", "units", "stray")
    return (rows.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_compare(least), "a long, b long"))


def near_links(rows: DataFrame, least: float, group_size: int) -> DataFrame:
    """Links between different texts that join all near duplicates.

    ``rows`` (doc_id, node, bands, units) may repeat a text; one row of each counts.
    Only texts that share a bucket have their shingles moved.
    A bucket of up to ``group_size`` texts is one group. A larger one is dealt into
    groups that all hold its first text; whatever these leave unjoined is then compared
    with the whole bucket, in groups again.
    """
    first = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    keys = (rows.select("node", "doc_id", "bands").join(first, ["node", "doc_id"], "left_semi")
            .select("node", F.explode("bands").alias("key")))
    buckets = (keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first"),
                                       F.sum(F.xxhash64("node").cast("decimal(20)")).alias("members"))
               .where("n > 1").groupBy("n", "first", "members").agg(F.min("key").alias("key")))
    groups = F.ceil(F.col("n") / group_size).cast("int")
    members = staged(keys.join(buckets.select("key", "first", groups.alias("groups")), "key"), "buckets")
    wanted = first.join(members.select("node").distinct(), "node", "left_semi")
    units = staged(rows.select("node", "doc_id", "units").join(wanted, ["node", "doc_id"], "left_semi")
                   .select("node", "units"), "bucket-texts")
    own = F.pmod(F.xxhash64("node", "key"), F.col("groups")).cast("int")
    every = F.sequence(F.lit(0), F.col("groups") - 1)
    dealt = members.select("node", "key", F.explode(
        F.when(F.col("node") == F.col("first"), every).otherwise(F.array(own))).alias("part"))
    links = staged(_linked(dealt.select(F.struct("key", "part").alias("grouped"), "node", F.lit(True).alias("stray")),
                           units, least), "near-links")
    large = members.where("groups > 1")
    if large.isEmpty():
        return links

    roots = components(links)
    large = staged(large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "large")
    main = (large.groupBy("key", "root").count().groupBy("key")
            .agg(F.max_by("root", "count").alias("main"), F.sum("count").alias("n"), F.max("count").alias("joined"))
            .where("joined < n").select("key", "main", F.ceil((F.col("n") - F.col("joined")) / group_size)
                                        .cast("int").alias("stray_groups")))
    rest = large.join(main, "key").withColumns({"own": own, "stray": F.col("root") != F.col("main")})
    stray_own = F.pmod(F.xxhash64("node", "key"), F.col("stray_groups")).cast("int")
    as_member = rest.select("node", "key", F.col("own").alias("part"), F.lit(False).alias("stray"),
                            F.explode(F.sequence(F.lit(0), F.col("stray_groups") - 1)).alias("with"))
    as_stray = rest.where("stray").select("node", "key", F.explode(every).alias("part"),
                                          F.lit(True).alias("stray"), stray_own.alias("with"))
    pairs = (as_member.unionByName(as_stray).groupBy("key", "part", "with", "node")
             .agg(F.max("stray").alias("stray")))
    more = _linked(pairs.select(F.struct("key", "part", "with").alias("grouped"), "node", "stray"), units, least)
    return links.unionByName(staged(more, "more-links"))


def near_duplicates(docs: DataFrame, least: float = 0.8, banding: Banding = Banding(),
                    group_size: int = 1000) -> DataFrame:
    """One row per document (``doc_id``, ``text``): its class and whether it stays.

    ``class_id`` is the smallest id among the documents that a chain of near duplicates
    joins, ``class_size`` their number, and the document of that id is ``kept``. Equal
    texts are in one class, also empty and NULL ones. Rows of the same id and text share
    their verdict.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"))
                  .select("doc_id", "node", signed("text", banding).alias("s"))
                  .select("doc_id", "node", "s.bands", "s.units"), "signatures")
    numbered = rows.withColumn("doc_id", F.xxhash64("doc_id"))  # never NULL, so the row can be looked up
    roots = components(near_links(numbered, least, group_size))
    classed = staged(rows.select("doc_id", "node").join(roots, "node", "left").select(
        "doc_id", "node", F.coalesce("root", "node").alias("root")), "classed")
    classes = staged(classed.groupBy("root").agg(F.min("doc_id").alias("class_id"),
                                                 F.count("*").alias("class_size")), "classes")
    return classed.join(classes, "root").select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "node")


def without_near_copies(docs: DataFrame, **options: object) -> DataFrame:
    """The documents with one id and text left of each class of near duplicates, columns unchanged.

    Rows that repeat both share their verdict; remove exact copies first to keep one of them.
    """
    gone = near_duplicates(docs, **options).where("NOT kept").select("doc_id", "node").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col("doc_id").alias("key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    same = (F.col("hash") == F.col("node")) & F.col("key").eqNullSafe(F.col("doc_id"))
    return rows.join(gone, same, "left_anti").select("row.*")
