"""Does search interest help to predict prices, or do prices help to predict interest?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.plans.silver import SERIES_KEYS

#: Weeks needed before a series is tested.
MIN_WEEKS = 52


def _residual(explained: np.ndarray, *earlier: np.ndarray) -> float | None:
    """Squared error of the least-squares fit with a constant; None if the fit is not unique."""
    columns = np.column_stack([np.ones(len(explained)), *earlier])
    size = np.linalg.norm(columns, axis=0)
    if not size.all():
        return None
    columns = columns / size  # prices move by hundredths, interest by tens
    factors, _, rank, _ = np.linalg.lstsq(columns, explained, rcond=1e-10)
    return float(np.sum((explained - columns @ factors) ** 2)) if rank == columns.shape[1] else None


def granger_test(explained: np.ndarray, own: list[np.ndarray], other: list[np.ndarray]) -> tuple[float | None, float | None]:
    """F statistic and p-value for two earlier values of ``other`` adding to those of ``own``.

    Both are None if the fit is not unique or leaves no error to compare with.
    """
    long = _residual(explained, *own, *other)
    if long is None or long <= 1e-24 * np.sum(explained ** 2):
        return None, None
    free = len(explained) - 5
    f = max(_residual(explained, *own) - long, 0.0) / 2 / (long / free)
    return f, float((1 + 2 * f / free) ** (-free / 2))  # the F distribution's tail for 2 and ``free`` degrees


def interest_causality_test(weekly: DataFrame, interest: DataFrame) -> DataFrame:
    """Granger tests per series, of interest on later price moves and of prices on later interest.

    A row is fitted for each week whose two predecessors have a price move and an interest
    change. A series has at most one row a week, so a group is bounded by the calendar.
    """
    def weeks(keys: tuple[str, ...], value: str, step: int):
        window = Window.partitionBy(*keys).orderBy(F.unix_date("week")).rangeBetween(7 * step, 7 * step)
        return F.max(value).over(window)

    def steps(frame: DataFrame, keys: tuple[str, ...], value: str, name: str) -> DataFrame:
        moved = frame.withColumn(name, F.col(value) - weeks(keys, value, -1))
        return moved.select(*keys, "week", name, weeks(keys, name, -1).alias(f"{name}_before"),
                            weeks(keys, name, 1).alias(f"{name}_next"))
    levels = weekly.select(*SERIES_KEYS, "week", F.when(F.col("last_price") > 0, F.ln("last_price")).alias("level"))
    rows = (steps(levels, SERIES_KEYS, "level", "move")
            .join(steps(interest.withColumn("interest", F.col("interest").cast("double")), ("asset",), "interest", "change"),
                  ["asset", "week"])
            .dropna(subset=["move", "move_before", "change", "change_before"]).drop("week"))

    def tested(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        results = []
        for direction, own, other in (("interest_to_price", "move", "change"), ("price_to_interest", "change", "move")):
            known = group.dropna(subset=[f"{own}_next"])
            if len(known) >= MIN_WEEKS:
                own_past, other_past = ([known[name].to_numpy(), known[f"{name}_before"].to_numpy()] for name in (own, other))
                results.append((*key, direction, len(known),
                                *granger_test(known[f"{own}_next"].to_numpy(), own_past, other_past)))
        return pd.DataFrame(results, columns=["asset", "venue", "direction", "n", "f", "p_value"])
    return rows.groupBy(*SERIES_KEYS).applyInPandas(
        tested, "asset string, venue string, direction string, n bigint, f double, p_value double")
