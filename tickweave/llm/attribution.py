"""How many tokens each part of a document takes, from one encoding of the whole.

Encoding parts alone gives other tokens than they have in their document. So the whole
text is encoded once, every token knows its bytes, and the parts' character spans are
looked up among them. A token that crosses a border belongs to the part that holds its
first byte, or with ``rule="middle"`` to the one that holds its middle byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tickweave.llm.tokens import encoder

PART = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                   StructField("n_tokens", LongType())])


def part_tokens(text: str | Column, borders: str | Column, vocabulary: str, rule: str = "first") -> Column:
    """An array of parts (start, end, n_tokens) of the text, in characters.

    ``borders`` is an array of characters at which parts start; the first part starts at
    0 and the last ends with the text. An empty or NULL text is one part without tokens.
    """
    @F.arrow_udf(ArrayType(PART))
    def run(texts: pa.Array, all_borders: pa.Array) -> pa.Array:
        source, counted, offsets = encoder(vocabulary), [], [0]
        for text, borders in zip(texts, all_borders, strict=True):
            text = text.as_py() or ""
            size = source.token_bytes[source.encode(text)]
            owner = np.cumsum(size) - size + ((size - 1) // 2 if rule == "middle" else 0)
            data = np.frombuffer(text.encode(), np.uint8)
            characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            at = np.unique(np.clip([0, *(borders.as_py() or []), len(text)], 0, len(text)))
            at = at if len(at) > 1 else np.array([0, 0])
            upto = np.searchsorted(owner, characters[at])
            counted.append((at[:-1], at[1:], np.diff(upto)))
            offsets.append(offsets[-1] + len(at) - 1)
        columns = [np.concatenate(c) if counted else [] for c in (zip(*counted, strict=True) if counted else [[]] * 3)]
        parts = pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()), strict=True)],
            names=PART.names)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)
    return run(text, borders)


def line_borders(text: str | Column) -> Column:
    """Where the lines of a text start; a newline belongs to the line that it ends."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def run(texts: pa.Array) -> pa.Array:
        codes = [np.frombuffer((t.as_py() or "").encode("utf-32-le"), np.uint32) for t in texts]
        starts = [np.append(0, np.flatnonzero(c == ord("\n")) + 1).astype(np.int32) for c in codes]
        return pa.array(starts, pa.list_(pa.int32()))
    return run(text)


def field_tokens(rows: DataFrame, fields: list[str], vocabulary: str, between: str = "\n",
                 rule: str = "first") -> DataFrame:
    """Add ``<field>_tokens`` for string columns that are encoded as one joined text.

    NULL fields are empty. A field's part includes the separator after it.
    """
    whole = F.concat_ws(between, *[F.coalesce(f, F.lit("")) for f in fields])
    border, borders, sizes = F.lit(0), [], []
    for f in fields:
        sizes.append(F.length(F.coalesce(f, F.lit(""))) + len(between))
        borders.append(border)
        border = border + sizes[-1]
    parts = part_tokens(whole, F.array(*borders).cast("array<int>"), vocabulary, rule)
    name = max(rows.columns, key=len) + "_parts"  # longer than any column of the rows
    counted = rows.withColumn(name, parts)

    def tokens(start: Column, size: Column) -> Column:
        own = F.filter(F.col(f"`{name}`"), lambda part: part["start"] == start)
        return F.when(size > 0, F.coalesce(F.get(own, F.lit(0))["n_tokens"], F.lit(0))).otherwise(0)
    return counted.select(*[F.col(f"`{c}`") for c in rows.columns], *[
        tokens(start, size).alias(f"{f}_tokens")
        for f, start, size in zip(fields, borders, sizes, strict=True)])
