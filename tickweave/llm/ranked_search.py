"""Exact ranked search of documents by the words that they share with a query.

A document's value for a term grows with the term's count in it and falls with its
length; a query weighs each of its terms by rarity. The score is the inner product of the
two vectors, in integers, so ranks do not depend on the order of additions.

Documents are reduced to their counts of query terms once. Each task then gathers its
documents into ball trees: a node knows a centre c of its vectors and a radius r around
it, so no document below it scores more than q.c + |q|r for a query q. Radii along single
terms give a second bound of this kind, and the lower one counts. A query opens the
node of the highest bound first and stops when no bound reaches its k-th best score.
Bounds are floating-point numbers, rounded up by more than they can be off.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickweave.llm.stage import staged

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z as a-z.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b
                   if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))
ROUNDING = 1e-9  # relative; sums of fewer than 2**20 non-negative numbers are off by less


def terms(text: bytes, chunk: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of about ``chunk`` bytes."""
    data, start = text.translate(TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + chunk)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _counted(vocabulary: dict[bytes, int]) -> Callable:
    """Per document its number of terms, and which terms of the vocabulary it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_terms, found, times = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                total, counts = 0, Counter()
                for part in terms(text.as_py() or b""):
                    total += len(part)
                    counts.update(map(vocabulary.get, part))
                counts.pop(None, None)
                n_terms.append(total)
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_terms, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n_terms", "terms", "times"])
    return run


class BallTree:
    """Nested balls around the rows of a matrix of non-negative numbers.

    A node has one radius for the whole vectors and one along each term. Most terms are
    absent from most nodes, where the second gives the closer bound.
    """

    def __init__(self, rows: np.ndarray, leaf_size: int = 16) -> None:
        self.rows, self.leaf_size = rows, leaf_size
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray | None] = []
        balls: list[tuple] = []
        self._add(np.arange(len(rows)), balls)
        self.centre, self.reach, self.radius = map(np.array, zip(*balls, strict=True))

    def _add(self, members: np.ndarray, balls: list[tuple]) -> int:
        """Add the node of some rows: its centre, how far it reaches up each term, its radius."""
        node = len(self.children)
        self.children.append(None)
        self.members.append(None)
        balls.append(())
        if len(members) <= self.leaf_size:
            rows = self.rows[members].astype(np.float64)
            centre, reach = rows.mean(axis=0), rows.max(axis=0)
            radius = np.sqrt(((rows - centre) ** 2).sum(axis=1).max())
            self.members[node] = members
        else:
            self.children[node] = pair = tuple(self._add(half, balls) for half in self._halves(members))
            (c, up, r), (d, also, s) = balls[pair[0]], balls[pair[1]]
            centre, reach = (c + d) / 2, np.maximum(up, also)
            radius = np.sqrt(((c - centre) ** 2).sum()) + max(r, s)
        balls[node] = centre, reach, radius * (1 + ROUNDING)
        return node

    def _halves(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split at the median between two rows that lie far apart."""
        rows = self.rows[members]
        norms = np.einsum("ij,ij->i", rows, rows)
        far = int(np.argmax(norms - 2 * (rows @ rows[0])))
        other = int(np.argmax(norms - 2 * (rows @ rows[far])))
        order = np.argsort(rows @ (rows[far] - rows[other]), kind="stable")
        return members[order[: len(order) // 2]], members[order[len(order) // 2:]]

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For every node, no less than the score of any row in it."""
        weights = weights.astype(np.float64)
        ball = self.centre[:, terms] @ weights + np.sqrt(weights @ weights) * self.radius
        return np.minimum(ball, self.reach[:, terms] @ weights) * (1 + ROUNDING)


class Ranking:
    """The ``k`` best documents of one query so far; of equal scores the smaller ids."""

    def __init__(self, terms: list[int], weights: list[int], k: int) -> None:
        self.terms, self.weights, self.k = np.array(terms, np.int64), np.array(weights, np.int64), k
        self.scores, self.ids, self.least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def visit(self, tree: BallTree, ids: np.ndarray) -> None:
        """Open the nodes that may hold a better document, the most promising first."""
        upper = tree.bounds(self.terms, self.weights)
        queue = [(-upper[0], 0)]
        while queue and -queue[0][0] >= self.least:
            node = heapq.heappop(queue)[1]
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(queue, (-upper[child], child))
            else:
                members = tree.members[node]
                values = tree.rows[members[:, None], self.terms].astype(np.int64)
                self._take(values @ self.weights, ids[members])

    def _take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.least = int(self.scores[-1])


def _best(queries: list[tuple[object, list[int], list[int]]], n_vocabulary: int, n_docs: int, all_terms: int,
          k: int, schema: pa.Schema, cells: int = 1 << 22) -> Callable:
    """The best documents of each query among a partition's, in trees of ``cells`` numbers."""
    def tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = max(32, cells // max(1, n_vocabulary))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                found = part.column(2)
                counts = part.column(3).flatten().to_numpy(zero_copy_only=False)
                lengths = np.array([50 + 50 * n * n_docs // all_terms for n in part.column(1).to_pylist()], np.int64)
                row = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy(zero_copy_only=False))
                rows = np.zeros((len(part), n_vocabulary), np.float32)  # holds integers up to 2**24 exactly
                rows[row, found.flatten().to_numpy(zero_copy_only=False)] = (
                    1_000_000_000 * counts // (1000 * counts + 20 * lengths[row]))
                yield rows, part.column(0).to_numpy(zero_copy_only=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(terms, weights, k) for _, terms, weights in queries]
        for rows, ids in tree_rows(batches):
            tree = BallTree(rows)
            for ranking in rankings:
                ranking.visit(tree, ids)
        for (item, *_), ranking in zip(queries, rankings, strict=True):
            if len(ranking.ids):
                columns = [pa.array([item] * len(ranking.ids), schema.field(0).type), ranking.ids, ranking.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)
    return run


def _ranked(docs: DataFrame, items: list[Row], item_type: StructField, k: int) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    wanted: dict[object, set[bytes]] = {}
    for item in items:
        own = wanted.setdefault(item["item_id"], set())
        own.update(*terms((item["text"] or "").encode()))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    counted = staged(docs.select("doc_id", "text").mapInArrow(
        _counted(vocabulary), StructType.fromDDL("doc_id long, n_terms long, terms array<int>, times array<long>")),
        "term-counts")
    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    def weight(term: int) -> int:
        return math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * holding[term] + 1)))
    queries = []
    for item, own in wanted.items():
        known = sorted(i for i in map(vocabulary.get, own) if i in holding)
        queries.append((item, known, [weight(i) for i in known]))
    schema = StructType([item_type, StructField("doc_id", LongType()), StructField("score", LongType())])
    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _best(queries, len(vocabulary), total["docs"], total["terms"] or 1, k, to_arrow_schema(schema)), schema)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50, pass_bytes: int = 1 << 20) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Columns: item_id, rank (from 1), doc_id, score. Equal scores rank by ascending
    ``doc_id``; documents that share no term with an item are not returned, so a NULL or
    empty text never is. Documents without an id count in the corpus statistics only.
    Rows of one item id (NULL is one too) are one item with the terms of all of them;
    repeated documents are ranked one by one. Other columns are ignored.

    Items are searched in passes of about ``pass_bytes`` of their text, so what a task
    holds does not grow with their number. Each pass reads all documents.
    """
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    passes = 1 + size // pass_bytes
    own_pass = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    parts = [_ranked(docs, items.where(own_pass == i).collect(), items.schema["item_id"], k) for i in range(passes)]
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.unionAll, parts).withColumn("rank", place).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
