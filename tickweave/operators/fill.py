"""Repeated neighbour-mean filling of gaps inside each series.

One pass of the neighbour mean is a plain window (see
``cleaning.impute_centered_mean``). Repeating it until nothing changes is a
fixed point per series whose number of rounds depends on the longest run of
missing values, so it is computed per series with ``applyInPandas``: Spark
shuffles the rows by series key and each task iterates over whole series in
numpy. Only series that one window pass cannot settle take that path. A
series holds at most one row per day of its span, which bounds every group.

``fills_over_time`` follows one pass of the fill through the deliveries of a series: each
landing moment touches only the gaps within reach of the rows that it brings or changes.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.session import materialize

# The per-series functions below run in Python workers; shipping this module
# by value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fill_rounds(values: np.ndarray, radius: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Fill NaNs by the mean of valid values within ``radius`` rows, repeatedly.

    Each round uses the values as they stood after the previous round. Returns
    the filled values and the round in which each was filled (0 for values
    valid from the start, -1 for values never filled). Sums run left to right,
    as a row-framed window sums them, so round 1 matches it exactly.
    """
    v = values.astype("float64").copy()
    n = len(v)
    rounds = np.where(np.isnan(v), -1, 0)
    k = 0
    while True:
        missing = np.isnan(v)
        if not missing.any():
            break
        total = np.zeros(n)
        count = np.zeros(n, dtype=np.int64)
        for off in range(-radius, radius + 1):
            if off == 0:
                continue
            shifted = np.full(n, np.nan)
            if off < 0:
                shifted[-off:] = v[:n + off]
            else:
                shifted[:n - off] = v[off:]
            ok = ~np.isnan(shifted)
            total = np.where(ok, total + np.where(ok, shifted, 0.0), total)
            count += ok
        target = missing & (count > 0)
        if not target.any():
            break
        k += 1
        v = np.where(target, total / np.maximum(count, 1), v)
        rounds = np.where(target, k, rounds)
    return v, rounds


def iterative_fill(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   radius: int = 2, round_col: str = "round_filled") -> DataFrame:
    """Fill each series' NULLs round after round until a round changes nothing.

    Adds ``round_col``: 0 for values valid from the start, k for values filled
    in round k, NULL for values that can never be filled.

    Round 1 is a window over every series in the JVM. Only series that still
    hold a NULL after it and have at least one valid value (so later rounds
    will change them) go through the per-series loop in Python; the rest keep
    the window's result.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    nb = F.avg(value).over(ordered.rowsBetween(-radius, radius))
    v = F.col(value)
    first = materialize(
        df.withColumn("_orig", v).withColumn("_nb", nb)
        .withColumn(round_col, F.when(v.isNotNull(), F.lit(0))
                    .when(F.col("_nb").isNotNull(), F.lit(1)).cast("int"))
        .withColumn(value, F.coalesce(v, F.col("_nb")))
        .withColumn("_pending", F.max(v.isNull().cast("int")).over(whole)
                    * F.max(v.isNotNull().cast("int")).over(whole)))
    out_cols = [*df.columns, round_col]
    settled = first.where(F.col("_pending") == 0).select(*out_cols)
    hard = first.where(F.col("_pending") == 1).select(
        *[F.col("_orig").alias(c) if c == value else F.col(c) for c in df.columns])
    return settled.unionByName(_fill_in_python(hard, keys, order, value, radius, round_col))


def _fill_in_python(df: DataFrame, keys: list[str], order: str, value: str, radius: int,
                    round_col: str) -> DataFrame:
    fields = [f for f in df.schema.fields]
    out_schema = T.StructType([*fields, T.StructField(round_col, T.IntegerType(), True)])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        vals = pd.to_numeric(pdf[value], errors="coerce").to_numpy(dtype="float64",
                                                                   na_value=np.nan)
        filled, rounds = fill_rounds(vals, radius)
        pdf[value] = filled
        pdf[round_col] = pd.array(np.where(rounds < 0, None, rounds), dtype="Int32")
        return pdf

    return df.groupBy(*keys).applyInPandas(per_series, schema=out_schema)


def fill_changes(day: np.ndarray, moment: np.ndarray, value: np.ndarray,
                 radius: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """When the fill of each missing value of one series begins or changes, and to what.

    The input has one row per day and moment at which the day's value became ``value`` (NaN:
    missing). A day exists from its first moment on. Returns days, moments and fills (NaN:
    no valid value within ``radius`` rows), in the order of the moments.
    """
    order = np.lexsort((day, moment))
    day, moment, value = day[order], moment[order], value[order]
    known, now, fill = day[:0], value[:0], value[:0]  # rows so far by day, their values and fills
    reach = np.arange(-radius, radius + 1)
    beside = reach[reach != 0]
    out = [(day[:0], moment[:0], value[:0])]
    starts = np.flatnonzero(np.r_[True, moment[1:] != moment[:-1]]) if len(moment) else []
    for start, end in zip(starts, [*starts[1:], len(moment)]):
        days = day[start:end]
        added = np.setdiff1d(days, known, assume_unique=True)
        if len(added):
            place = np.searchsorted(known, added)
            known, now, fill = (np.insert(known, place, added), np.insert(now, place, np.nan),
                                np.insert(fill, place, np.nan))
        at = np.searchsorted(known, days)
        now[at] = value[start:end]
        near = np.unique(np.clip(at[:, None] + reach, 0, len(known) - 1))
        near = near[np.isnan(now[near])]
        rows = near[:, None] + beside
        values = np.where((rows >= 0) & (rows < len(known)), now[np.clip(rows, 0, len(known) - 1)], np.nan)
        n = (~np.isnan(values)).sum(axis=1)
        filled = np.where(n > 0, np.nansum(values, axis=1) / np.maximum(n, 1), np.nan)
        differs = (filled != fill[near]) & ~(np.isnan(filled) & np.isnan(fill[near]))
        told = differs | np.isin(near, at)
        fill[near] = filled
        out.append((known[near[told]], np.full(told.sum(), moment[start]), filled[told]))
    return tuple(np.concatenate(parts) for parts in zip(*out))


def fills_over_time(states: DataFrame, keys: Sequence[str], order: str, moment: str, value: str,
                    radius: int = 2) -> DataFrame:
    """Every value that the neighbour-mean fill of a missing value has taken, and since when.

    ``states`` has a row whenever the ``value`` of a series' day (``order``) changed at a
    ``moment``; NULL is missing. Returns the same columns. Each series is followed in one
    pass over its changes, so the work grows with them and not with pairs of gaps and days.
    """
    keys = list(keys)
    names = [order, moment, value]

    def per_series(key: tuple, table: pa.Table) -> pa.Table:
        changes = fill_changes(table[order].to_numpy(), table[moment].to_numpy(),
                               table[value].cast(pa.float64()).to_numpy(), radius)
        series = [pa.repeat(pa.scalar(k.as_py(), pa.string()), len(changes[0])) for k in key]
        return pa.table([*series, *[pa.array(c, from_pandas=True) for c in changes]], names=[*keys, *names])

    numbers = states.select(*keys, F.unix_date(order).alias(order), F.unix_micros(moment).alias(moment), value)
    schema = ", ".join([*[f"`{k}` string" for k in keys], f"`{order}` int, `{moment}` long, `{value}` double"])
    return numbers.groupBy(*keys).applyInArrow(per_series, schema=schema).select(
        *keys, F.date_from_unix_date(order).alias(order), F.timestamp_micros(moment).alias(moment), value)
