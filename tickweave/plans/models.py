"""Models and derived series: similarity, stitching, forecasting, clusters, anomalies.

- ``asset_interest_similarity``: each asset's five most alike interest curves
  (exact Pearson over shared weeks, blocked matrix products).
- ``interest_rescale_overlap``: separately scaled downloads of one asset
  stitched into one comparable weekly series.
- ``interest_forecast_next_week``: a linear model trained on past weeks that
  forecasts each asset's interest of the next week, with a time-based hold-out.
- ``asset_interest_clusters``: k-means over each asset's normalised weekly
  interest curve.
- ``price_anomaly_model``: a robust per-series model of daily moves that
  scores every silver price.

Models are fitted with Spark ML (distributed) or per-series statistics from
built-in aggregates; none collects data to the driver.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators.cleaning import latest_per_key
from tickweave.operators.similarity import top_correlated
from tickweave.plans.silver import PRICE_KEYS, SERIES_KEYS
from tickweave.session import materialize


# ---------------------------------------------------------------- similarity

def asset_interest_similarity(interest: DataFrame, k: int = 5, min_weeks: int = 52) -> DataFrame:
    """Each asset's ``k`` most correlated other assets over shared weeks."""
    top = top_correlated(interest, "asset", "week", "interest", k=k, min_shared=min_weeks)
    return top.select(F.col("key").alias("asset"), "rank", F.col("other").alias("other_asset"),
                      "r", F.col("n_shared").alias("n_weeks"))


# ---------------------------------------------------------------- stitching

def weekly_values(interest_lines: DataFrame) -> DataFrame:
    """One value ``v`` per file and week from valid interest lines; of several, the last line's."""
    return materialize(
        latest_per_key(interest_lines, ("asset", "file_id", "week"), ("line_no",), ("interest", "landed_at"))
        .select("asset", "file_id", "landed_at", "week", F.col("interest").cast("double").alias("v")))


def file_factors(per_file: DataFrame) -> DataFrame:
    """The factor that maps each interest file onto its asset's scale, and the round it was found in.

    Each file is its own scale (its peak is near 100). Per asset, the anchor is the file
    with the most weeks (then the latest landed, then the larger file id); it has factor 1
    and round 0. In every further round, files look at the weeks that they share with
    files scaled so far: the factor is the sum of these files' mean scaled values there over
    the sum of the file's own. Files that never share positive weeks get no row.
    """
    sizes = per_file.groupBy("asset", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("landed_at"))
    factors = (sizes.groupBy("asset").agg(F.max(F.struct("n", "landed_at", "file_id")).alias("a"))
               .select("asset", F.col("a.file_id").alias("file_id"), F.lit(1.0).alias("factor"), F.lit(0).alias("round")))
    for number in itertools.count(1):
        stitched = (per_file.join(factors, ["asset", "file_id"]).groupBy("asset", "week")
                    .agg(F.avg(F.col("v") * F.col("factor")).alias("ref")))
        shared = per_file.join(factors, ["asset", "file_id"], "left_anti").join(stitched, ["asset", "week"])
        gained = materialize(shared.groupBy("asset", "file_id")
                             .agg(F.sum("ref").alias("target"), F.sum("v").alias("own"))
                             .where("target > 0 AND own > 0")
                             .select("asset", "file_id", (F.col("target") / F.col("own")).alias("factor"),
                                     F.lit(number).alias("round")))
        if gained.isEmpty():
            return factors
        factors = factors.unionByName(gained)


def interest_file_scales(interest_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per interest file of the manifest: its weeks, and its factor and round in the stitching.

    ``factor`` and ``round`` are NULL for files without values and for those that share
    no weeks with any chain of files from the anchor.
    """
    own_asset = files.where("feed = 'interest'").select("file_id", "asset")
    per_file = weekly_values(interest_lines.drop("asset").join(own_asset, "file_id"))
    weeks = per_file.groupBy("file_id").agg(F.count("*").alias("n_weeks"))
    return (own_asset.join(weeks, "file_id", "left").join(file_factors(per_file).drop("asset"), "file_id", "left")
            .select("file_id", "asset", F.coalesce("n_weeks", F.lit(0)).alias("n_weeks"), "factor", "round"))


def interest_rescale_overlap(interest_lines_typed: DataFrame) -> DataFrame:
    """Stitch each asset's separately scaled interest files into one weekly series.

    Values are mapped onto one scale with ``file_factors``. The stitched value of a week
    is the mean of its scaled values, and the asset's series is finally rescaled so that
    its peak is 100.

    Input: typed interest lines with a valid week and value (file_id,
    line_no, asset, landed_at, week, interest). Output: asset, week,
    interest (double, stitched), n_files (files covering the week),
    n_unscaled (those among them that overlapped nothing and kept factor 1).
    """
    per_file = weekly_values(interest_lines_typed)
    scaled = (per_file.join(file_factors(per_file), ["asset", "file_id"], "left")
              .withColumn("_unscaled", F.col("factor").isNull())
              .withColumn("factor", F.coalesce(F.col("factor"), F.lit(1.0))))
    weekly = scaled.groupBy("asset", "week").agg(
        F.avg(F.col("v") * F.col("factor")).alias("_s"),
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("_unscaled"), F.lit(1))).alias("n_unscaled"))
    peak = F.max("_s").over(Window.partitionBy("asset"))
    return weekly.select("asset", "week",
                         F.when(peak > 0, F.col("_s") * 100.0 / peak).alias("interest"),
                         "n_files", F.col("n_unscaled").cast("long"))


# ---------------------------------------------------------------- forecasting

FORECAST_FEATURES = ("interest", "interest_lag1", "interest_lag2", "recent_mean", "price_move")


def _days(keys: tuple[str, ...], order: str, first: int, last: int):
    """Window over the rows of a series dated ``first`` to ``last`` days from each row."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(order)).rangeBetween(first, last)


def forecast_features(gold: DataFrame, interest: DataFrame) -> DataFrame:
    """One row per asset and week: recent interest, the price move, next week's interest.

    Earlier and later weeks are looked up by date. A missing earlier week takes
    the value of the week after it. ``recent_mean`` covers eight weeks, and
    ``price_move`` is the mean over venues of the smoothed price's change in a
    week, 0 where no venue has one.
    """
    week_ago = F.max("price_ma").over(_days(SERIES_KEYS, "date", -7, -7))
    moves = (gold.select("asset", F.col("date").alias("week"),
                         F.when(week_ago > 0, F.col("price_ma") / week_ago - 1).alias("move"))
             .groupBy("asset", "week").agg(F.avg("move").alias("price_move")))
    value = F.col("interest").cast("double")

    def at(days: int) -> F.Column:
        return F.max(value).over(_days(("asset",), "week", days, days))
    weekly = interest.select(
        "asset", "week", value.alias("interest"),
        F.coalesce(at(-7), value).alias("interest_lag1"),
        F.coalesce(at(-14), at(-7), value).alias("interest_lag2"),
        F.avg(value).over(_days(("asset",), "week", -49, 0)).alias("recent_mean"),
        at(7).alias("next_interest"))
    return weekly.join(moves, ["asset", "week"], "left").na.fill(0.0, subset=["price_move"])


def interest_forecast_next_week(gold: DataFrame, interest: DataFrame,
                                holdout_fraction: float = 0.2) -> DataFrame:
    """Fit next week's interest on recent interest and price moves; predict every week.

    Training rows are those dated before the cut-off date that leaves about
    ``holdout_fraction`` of the labelled rows for testing. Returns one row per
    asset and week: asset, week, interest, next_interest (NULL when unknown),
    prediction and split ('train', 'test' or 'forecast' for weeks without a
    known next one).
    """
    feats = materialize(forecast_features(gold, interest))
    labelled = feats.where(F.col("next_interest").isNotNull())
    cutoff = labelled.agg(F.percentile_approx(F.unix_date("week"), 1 - holdout_fraction,
                                              10_000)).first()[0]
    if cutoff is None:
        raise ValueError("no asset has two weeks in a row to train on")
    is_train = F.unix_date("week") < F.lit(int(cutoff))
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="next_interest",
                          predictionCol="prediction", regParam=0.0)
    model = Pipeline(stages=[assembler, lr]).fit(labelled.where(is_train))
    scored = model.transform(feats)
    split = (F.when(F.col("next_interest").isNull(), F.lit("forecast"))
             .when(is_train, F.lit("train")).otherwise(F.lit("test")))
    return scored.select("asset", "week", "interest", "next_interest", "prediction",
                         split.alias("split"))


# ---------------------------------------------------------------- clustering

def interest_curves(interest: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Each asset's interest as a z-normalised dense vector over the week axis.

    Weeks an asset lacks get 0, its own mean after normalising. Assets with
    fewer than ``min_weeks`` weeks or a constant series are left out.
    """
    per_asset = Window.partitionBy("asset")
    z = interest.select(
        "asset", "week",
        ((F.col("interest") - F.avg("interest").over(per_asset))
         / F.stddev_pop("interest").over(per_asset)).alias("z"),
        F.count(F.lit(1)).over(per_asset).alias("n_weeks"),
        F.stddev_pop("interest").over(per_asset).alias("_sd"))
    z = z.where((F.col("n_weeks") >= min_weeks) & (F.col("_sd") > 0))
    # The week axis is the distinct weeks of the bounded calendar span.
    axis = (interest.select("week").distinct()
            .withColumn("idx", (F.dense_rank().over(Window.orderBy("week")) - 1).cast("int")))
    width = axis.agg(F.count(F.lit(1))).first()[0]
    pts = z.join(axis, "week")
    dense = (pts.groupBy("asset", "n_weeks")
             .agg(F.map_from_entries(F.collect_list(F.struct("idx", "z"))).alias("_m"))
             .select("asset", "n_weeks",
                     F.expr(f"transform(sequence(0, {width - 1}), i -> coalesce(_m[i], 0D))")
                     .alias("curve")))
    return dense.withColumn("features", array_to_vector("curve")).drop("curve")


def asset_interest_clusters(interest: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of assets by the shape of their normalised interest curve.

    Returns asset, cluster, n_weeks and distance (Euclidean, to the centre).
    """
    curves = interest_curves(interest)
    n = curves.count()
    if n == 0:
        raise ValueError("no asset has a usable interest curve")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(curves)
    centres = model.clusterCenters()
    spark = interest.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    scored = model.transform(curves).withColumn("_f", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return (scored.join(F.broadcast(centre_df), "cluster")
            .select("asset", F.col("cluster").cast("int"), "n_weeks", dist.alias("distance")))


# ---------------------------------------------------------------- anomalies

def price_anomaly_model(silver: DataFrame, threshold: float = 6.0,
                        least_spread: float = 0.001) -> DataFrame:
    """Score each silver price by how unusual its move is for its series.

    A move is the relative change from the last positive price before the
    row, so zero and negative prices have one too, and so does the row after
    them. Rows up to the first positive price are compared with that price.
    The model of a series is the median and the median absolute deviation
    (MAD) of its moves, both from ``percentile_approx`` over the series
    window, so the whole model is one shuffle by series. The score is
    |move - median| / (1.4826 * MAD), a robust z-score whose divisor is at
    least ``least_spread``; ``is_anomaly`` marks scores above ``threshold``.
    Only NULL prices and series without a positive price have no score.
    """
    whole = Window.partitionBy(*SERIES_KEYS)
    earlier = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    positive = F.col("price") > 0
    reference = F.coalesce(
        F.last(F.when(positive, F.col("price")), ignorenulls=True).over(earlier),
        F.min_by("price", F.when(positive, F.col("date"))).over(whole))
    moves = silver.select(*PRICE_KEYS, "price", (F.col("price") / reference - 1).alias("move"))
    with_median = moves.withColumn(
        "median", F.percentile_approx("move", 0.5, 10_000).over(whole))
    off = F.abs(F.col("move") - F.col("median"))
    scored = with_median.withColumn("mad", F.percentile_approx(off, 0.5, 10_000).over(whole))
    score = off / F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(least_spread))
    return scored.select(*PRICE_KEYS, "price", "move", score.alias("score"),
                         (score > F.lit(threshold)).alias("is_anomaly"))
