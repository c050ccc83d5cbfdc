"""Packing of tokenised documents into fixed-length training sequences.

Documents keep their order. The ids of one partition form a stream, and dynamic
programming chooses where the stream is cut into windows of at most ``limit`` ids:
a window's cost is its padding plus a penalty for the kind of its cut. The end of a
document costs nothing, the end of a sentence little, and any 32nd id more. The best
predecessor within ``limit`` ids comes from a monotone queue, so a stream of n
possible cuts takes O(n) steps.

A window whose length is a power of two needs no padding. A window that would be
padded a lot (the last one of a partition) is therefore split into such lengths.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tickweave.llm.tokens import Encoder, encoder

PIECE_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@dataclass
class Penalties:
    """Price of a cut in ids of padding, by where it falls."""

    sentence: int = 4
    elsewhere: int = 16
    stride: int = 32


def best_cuts(positions: list[int], penalties: list[int], limit: int) -> list[int]:
    """Positions of the cheapest cuts from the first to the last position.

    ``positions`` ascend from 0, at most ``limit`` apart. With f the least cost up to
    a cut, f(i) = penalty(i) + limit - position(i) + min over j of f(j) + position(j);
    ``value`` holds f + position, and the queue keeps its possible minima in order.
    """
    value, back, queue = [0] * len(positions), [0] * len(positions), deque([0])
    for i in range(1, len(positions)):
        reach = positions[i] - limit
        while positions[queue[0]] < reach:
            queue.popleft()
        back[i] = queue[0]
        value[i] = cost = value[queue[0]] + limit + penalties[i]
        while queue and value[queue[-1]] > cost:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(positions) - 1
    while i:
        cuts.append(positions[i])
        i = back[i]
    return cuts[::-1]


def power_lengths(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


class Packer:
    """Cuts one stream of documents; holds at most ``block`` ids besides one document."""

    def __init__(self, limit: int, penalties: Penalties, sentence_end: np.ndarray,
                 block: int = 1 << 18) -> None:
        self.limit, self.penalties, self.sentence_end, self.block = limit, penalties, sentence_end, block
        self.waiting: list[tuple[object, int, np.ndarray]] = []  # document, ids packed before, all ids
        self.size = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Take one document's ids; yield the windows that are settled by now."""
        self.waiting.append((key, 0, ids))
        self.size += len(ids)
        if self.size >= self.block:
            yield from self._windows(last=False)

    def finish(self) -> Iterator[list[tuple]]:
        if self.size:
            yield from self._windows(last=True)

    def _cuts(self, ids: np.ndarray, ends: np.ndarray) -> list[int]:
        price = np.full(len(ids) + 1, -1, np.int64)
        price[self.penalties.stride:: self.penalties.stride] = self.penalties.elsewhere
        price[1:][self.sentence_end[ids]] = self.penalties.sentence
        price[ends] = 0
        price[0] = 0
        at = np.flatnonzero(price >= 0)
        return best_cuts(at.tolist(), price[at].tolist(), self.limit)

    def _windows(self, last: bool) -> Iterator[list[tuple]]:
        ends = np.cumsum([len(ids) - done for _, done, ids in self.waiting])
        cuts = self._cuts(np.concatenate([ids[done:] for _, done, ids in self.waiting]), ends)
        if not last:
            cuts.pop()  # the last window may still grow
        start, first = 0, 0
        for cut in cuts:
            length = cut - start
            lengths = power_lengths(length)
            if self.limit - length <= self.penalties.elsewhere * (len(lengths) - 1):
                lengths = [length]
            for part in lengths:
                window, first = self._take(first, part)
                yield window
            start = cut
        self.waiting, self.size = self.waiting[first:], self.size - start

    def _take(self, first: int, length: int) -> tuple[list[tuple], int]:
        """The pieces (document, start, ids, document's ids) of the next ``length`` ids."""
        pieces = []
        while length:
            key, done, ids = self.waiting[first]
            taken = min(length, len(ids) - done)
            pieces.append((key, done, ids[done: done + taken], len(ids)))
            self.waiting[first] = key, done + taken, ids
            first += done + taken == len(ids)
            length -= taken
        return pieces, first


def _sentence_ends(source: Encoder) -> np.ndarray:
    ends = np.zeros(len(source.token_bytes), bool)
    for token in range(len(ends)):
        if source.token_bytes[token]:
            ends[token] = source.bpe.decode_single_token_bytes(token).endswith(
                (b".", b"!", b"?", b"\n"))
    return ends


def _pack_partition(vocabulary: str, limit: int, end_id: int, penalties: Penalties,
                    keep_ids: bool, schema: pa.Schema, batch_ids: int = 1 << 19) -> Callable:
    """Pack the documents of a partition; hand over rows once they hold ``batch_ids`` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = encoder(vocabulary)
        packer = Packer(limit, penalties, _sentence_ends(source))

        def windows() -> Iterator[list[tuple]]:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    yield from packer.add(key, np.append(source.encode(text.as_py() or ""), np.uint32(end_id)))
            yield from packer.finish()

        def written(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        rows, n_ids = [], 0
        for sequence, window in enumerate(windows(), TaskContext.get().partitionId() << 40):
            offset = 0
            for key, start, ids, total in window:
                raw = ids.tobytes()
                rows.append((key, start, len(ids), zlib.crc32(raw), total, sequence, offset, *[raw] * keep_ids))
                offset += len(ids)
            n_ids += offset
            if n_ids >= batch_ids:
                yield written(rows)
                rows, n_ids = [], 0
        if rows:
            yield written(rows)
    return run


def pack(docs: DataFrame, vocabulary: str, limit: int = 2048, end_id: int = 1,
         penalties: Penalties | None = None, keep_ids: bool = True) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) and return one row per piece.

    A document is its text's ids followed by ``end_id``; a NULL or empty text is that
    id alone. Every id lies in exactly one piece. A piece tells its first id's place in
    the document (``start``) and in the sequence (``offset``), its ``length``, the CRC-32
    of its ids as little-endian unsigned 32-bit numbers, and with ``keep_ids`` those
    numbers (``ids``). Sequences shorter than ``limit`` need padding, unless their
    length is a power of two. Rows that share an id are packed as separate documents.

    Each partition is packed on its own in the order of its rows, so nothing is
    shuffled; ``vocabulary`` must name a rank file on every executor.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    fields = [StructField("doc_id", docs.schema["doc_id"].dataType),
              *[StructField(c, LongType()) for c in PIECE_COLUMNS]]
    if keep_ids:
        fields.append(StructField("ids", BinaryType()))
    schema = StructType(fields)
    run = _pack_partition(vocabulary, limit, end_id, penalties or Penalties(), keep_ids,
                          to_arrow_schema(schema))
    return docs.select("doc_id", "text").mapInArrow(run, schema)
