"""Exact top-k correlation partners between series, by blocked matrix products.

Pearson correlation over the weeks two series share needs, per pair, the
count and the sums of x, y, x², y² and xy over the shared weeks. With each
series held as a dense vector over the week axis (zero where absent) and a
0/1 mask, all of these are matrix products of the series matrices.

Series are hashed into ``b`` blocks. Every block is sent to the tasks of the
``b`` block pairs it belongs to (an explode over block numbers and a group by
pair, never a cross join), each task multiplies its two blocks in numpy, a
chunk of rows at a time, and keeps only the best ``k`` partners per series,
and a final ranking merges those few candidates per series. No pair is ever
emitted as a row, and the result is exact: a partner in the overall top k is
in the top k of its own block pair and chunk.

All-pairs work is quadratic in the number of series whatever the layout;
what the layout controls is data movement, which is the series data times
``b``. So ``b`` is set from the parallelism wanted (about ``b * b / 2``
tasks), not from the number of series: more series make blocks larger, not
more numerous, and the row chunks keep a task's matrices small.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("other", T.StringType()),
    T.StructField("r", T.DoubleType()), T.StructField("n", T.LongType())])


def _dense(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(rows), width))
    m = np.zeros((len(rows), width))
    for r, (idx, val) in enumerate(zip(rows["idx"], rows["val"])):
        idx = np.asarray(idx, dtype=np.int64)
        x[r, idx] = np.asarray(val, dtype=np.float64)
        m[r, idx] = 1.0
    return x, m


def pair_statistics(xa, ma, xb, mb):
    """Shared-week count and Pearson r for every (row of a, row of b)."""
    n = ma @ mb.T
    sx = xa @ mb.T
    sy = ma @ xb.T
    sxx = (xa * xa) @ mb.T
    syy = ma @ (xb * xb).T
    sxy = xa @ xb.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        r = cov / np.sqrt(vx * vy)
    return n, r, vx, vy


def _top(keys_a, keys_b, n, r, vx, vy, k, min_shared, same):
    ok = (n >= min_shared) & (vx > 0) & (vy > 0) & np.isfinite(r)
    if same:
        np.fill_diagonal(ok, False)
    out = []
    for i in range(len(keys_a)):
        cols = np.nonzero(ok[i])[0]
        if not len(cols):
            continue
        order = sorted(cols, key=lambda c: (-r[i, c], keys_b[c]))[:k]
        out.extend((keys_a[i], keys_b[c], float(r[i, c]), int(n[i, c])) for c in order)
    return out


def n_blocks_for(n_keys: int, parallelism: int, min_block: int = 16) -> int:
    """Blocks so that block pairs give about four tasks per core, never tiny blocks."""
    wanted = max(1, math.ceil(math.sqrt(8 * parallelism)))
    return max(1, min(wanted, n_keys // min_block))


def top_correlated(series: DataFrame, key: str, time: str, value: str, k: int = 5,
                   min_shared: int = 52, n_blocks: int | None = None,
                   chunk_rows: int = 1024) -> DataFrame:
    """For each ``key``, its ``k`` most correlated other keys over shared times.

    Returns key, rank (1..k), other, r, n_shared. Pairs with fewer than
    ``min_shared`` shared times or a zero variance on either side are left
    out. Ties in r go to the smaller other key. ``n_blocks`` defaults to a
    value set from the session's parallelism.
    """
    points = series.select(F.col(key).alias("key"), F.col(time).alias("t"),
                           F.col(value).cast("double").alias("v")).where(
        F.col("t").isNotNull() & F.col("v").isNotNull())
    times = points.select("t").distinct()
    # The time axis is the distinct times (weeks of a bounded calendar span).
    axis = times.withColumn("idx", (F.dense_rank().over(Window.orderBy("t")) - 1).cast("int"))
    width = axis.agg(F.count(F.lit(1))).first()[0]
    if n_blocks is None:
        n_keys = points.select("key").distinct().count()
        n_blocks = n_blocks_for(n_keys, series.sparkSession.sparkContext.defaultParallelism)
    pts = points.join(axis, "t")
    vectors = (pts.groupBy("key")
               .agg(F.sort_array(F.collect_list(F.struct("idx", "v"))).alias("_p"))
               .select("key", F.expr("transform(_p, p -> p.idx)").alias("idx"),
                       F.expr("transform(_p, p -> p.v)").alias("val"))
               .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int")))
    replicated = (vectors.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
                  .select("*", F.least("block", "_j").alias("pi"),
                          F.greatest("block", "_j").alias("pj")).drop("_j"))

    def per_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = int(pdf["pi"].iloc[0]), int(pdf["pj"].iloc[0])
        a = pdf[pdf["block"] == i].drop_duplicates("key").reset_index(drop=True)
        b = pdf[pdf["block"] == j].drop_duplicates("key").reset_index(drop=True)
        xb, mb = _dense(b, width)
        keys_b = list(b["key"])
        rows = []
        for start in range(0, len(a), chunk_rows):
            part = a.iloc[start:start + chunk_rows]
            xa, ma = _dense(part, width)
            keys_a = list(part["key"])
            n, r, vx, vy = pair_statistics(xa, ma, xb, mb)
            if i == j:
                same = np.equal.outer(np.array(keys_a, dtype=object),
                                      np.array(keys_b, dtype=object))
                r = np.where(same, np.nan, r)
                rows += _top(keys_a, keys_b, n, r, vx, vy, k, min_shared, False)
            else:
                rows += _top(keys_a, keys_b, n, r, vx, vy, k, min_shared, False)
                rows += _top(keys_b, keys_a, n.T, r.T, vy.T, vx.T, k, min_shared, False)
        return pd.DataFrame(rows, columns=["key", "other", "r", "n"])

    candidates = (replicated.groupBy("pi", "pj").applyInPandas(per_pair, CANDIDATE_SCHEMA)
                  .dropDuplicates(["key", "other"]))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("r"), F.asc("other")))
    return (candidates.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("key", F.col("rank").cast("int"), "other", "r",
                    F.col("n").alias("n_shared")))


__all__ = ["top_correlated", "pair_statistics"]
