"""Splitting a corpus into shards of nearly equal bytes, copies of a text together.

Texts are put in order of a 64-bit hash, and the shards are consecutive runs of that
order. Equal texts have equal hashes, so no shard border can separate them, and each
shard is a random sample of the corpus. The smallest possible size of the largest
shard is found by binary search: a size is feasible if filling one shard after the
other needs no more shards than there are.

The search works on sums of bytes over the first ``hash_bits`` bits of the hash, at
most 2**hash_bits numbers whatever the size of the corpus. Groups of copies larger than
a fair share come last in the order, each in a shard of its own, so that no short run
is left between them; the others share the rest evenly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.stage import staged


def fill(total: list[int], capacity: int) -> list[int]:
    """Where shards start if each takes all it can hold; ``total`` holds running sums."""
    starts, at = [], 0
    while at < len(total) - 1:
        starts.append(at)
        at = bisect_right(total, total[at] + capacity) - 1
    return starts


def smallest_split(sizes: list[int], shards: int) -> list[int]:
    """First index of each shard so that the largest shard is as small as possible."""
    total = [0, *accumulate(sizes)]
    low, high = max([1, *sizes]), max(1, total[-1])
    while low < high:
        middle = (low + high) // 2
        if len(fill(total, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    # Any split between the earliest and the latest feasible borders has that largest
    # shard. Within them, each shard takes its part of what is left.
    earliest, at = [], len(sizes)
    for _ in range(shards - 1):
        at = bisect_left(total, total[at] - low)
        earliest.append(at)
    starts = [0]
    for left, least in zip(range(shards, 1, -1), reversed(earliest), strict=True):
        at = starts[-1]
        even = total[at] + (total[-1] - total[at]) / left
        border = bisect_left(total, even)
        if border > at + 1 and even - total[border - 1] < total[border] - even:
            border -= 1
        starts.append(min(max(border, least), bisect_right(total, total[at] + low) - 1))
    return starts


def above_fair_share(sizes: list[int], shards: int) -> list[int]:
    """Indices of the sizes that each fill more than an equal part of what larger ones leave."""
    rest, large = sum(sizes), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if len(large) == shards - 1 or sizes[i] * (shards - len(large)) <= rest:
            break
        large.append(i)
        rest -= sizes[i]
    return sorted(large)


def shard(docs: DataFrame, shards: int = 40, row_bytes: int = 16, hash_bits: int = 16,
          slot_rows: int = 20_000) -> DataFrame:
    """Give every document a ``shard`` and a ``slot``, its gapless place from 0 there.

    Needs ``doc_id`` and ``text``. ``size`` is the UTF-8 length of the text plus
    ``row_bytes``; a NULL text counts as empty. Also returns ``text_crc32``. Repeated
    rows each get a slot. With fewer different texts than shards, some stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "shard-rows")
    atom = F.shiftrightunsigned("text_hash", 64 - hash_bits).cast("int")
    atoms = sorted(rows.groupBy(atom.alias("atom")).agg(F.sum("size"), F.count("*")).collect())
    large = [atoms[i][0] for i in above_fair_share([size for _, size, _ in atoms], shards)]
    others = [(start, size) for start, size, _ in atoms if start not in large]
    starts = [others[i][0] for i in smallest_split([size for _, size in others], shards - len(large))[1:]
              if i < len(others)]
    in_order = reduce(lambda found, start: found + (atom >= start).cast("int"), starts, F.lit(0))
    rows = rows.withColumn("shard", reduce(
        lambda below, i: F.when(atom == large[i], shards - len(large) + i).otherwise(below), range(len(large)), in_order))

    # Slots count on from the parts before, so no window holds a whole shard.
    parts = 1 + sum(count for _, _, count in atoms) // (shards * slot_rows)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash"))
    return (rows.withColumn("inside", inside).join(first, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("inside") - 1).alias("slot")))
