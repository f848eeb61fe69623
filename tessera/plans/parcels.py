"""Parcel volume jobs over a folder holding ``parcel_counts.parquet``.

The raw table has one row per zone and day as reported: ``zonecode``, the day
as ``yyyy-MM-dd`` text (sometimes missing or malformed) and ``quanity`` (the
source's spelling).  Zones skip days and repeat rows; volumes differ by orders
of magnitude between zones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import parse_iso_day
from tessera.operators.extra_trees import ExtraTrees
from tessera.operators.kernels import rbf_features
from tessera.operators.metrics import regression_metrics
from tessera.operators.models import assembler
from tessera.operators.neighbours import nearest_label_mean
from tessera.operators.networks import NetworkRegressor
from tessera.session import table_path, work_path
from tessera.sources.files import ROWS_PER_PARTITION, materialize

RAW_PARCEL_SCHEMA = T.StructType([
    T.StructField("zonecode", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("quanity", T.LongType()),
])


def raw_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(RAW_PARCEL_SCHEMA).parquet(table_path(base_dir, "parcel_counts"))


def typed_parcels(raw: DataFrame) -> DataFrame:
    """Rows with a usable day: ``zonecode, day, quantity``; repeats kept."""
    return raw.select("zonecode", parse_iso_day("date").alias("day"),
                      F.col("quanity").alias("quantity")).where(F.col("day").isNotNull())


def parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_parcels(raw_parcels(spark, base_dir))


def parcel_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed parcel rows and a quarantine of rows without a usable date."""
    out_dir = out_dir or work_path(spark, "parcel_ingest")
    raw = raw_parcels(spark, base_dir)
    day = parse_iso_day("date")
    raw.where(day.isNull()).withColumn(
        "reason", F.when(F.col("date").isNull(), "missing date").otherwise("bad date")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed_parcels(raw).write.mode("overwrite").parquet(f"{out_dir}/parcels")
    return spark.read.parquet(f"{out_dir}/parcels")


def parcel_zone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: rows, rows with a date, rows with a quantity, and total quantity."""
    return raw_parcels(spark, base_dir).groupBy("zonecode").agg(
        F.count(F.lit(1)).alias("rows"), F.count("date").alias("date_count"),
        F.count("quanity").alias("q"), F.sum("quanity").alias("total"))


def daily_series(typed: DataFrame) -> DataFrame:
    """Every calendar day of each zone from its first to its last reported day,
    with the day's total (0 when absent) and whether any row was reported.

    The day spine is generated per zone from its own bounds, so its size is the
    zone's span, and the join to the daily totals is on (zone, day).
    """
    daily = typed.groupBy("zonecode", "day").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("__q"))
    bounds = typed.groupBy("zonecode").agg(F.min("day").alias("__lo"), F.max("day").alias("__hi"))
    spine = bounds.select("zonecode", F.explode(F.sequence("__lo", "__hi")).alias("day"))
    return (spine.join(daily, ["zonecode", "day"], "left")
                 .select("zonecode", "day", F.coalesce("__q", F.lit(0)).cast("bigint")
                         .alias("quantity"), F.col("__q").isNotNull().alias("reported")))


def parcel_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete daily series per zone with gaps filled by zero."""
    return daily_series(parcels(spark, base_dir))


def parcel_weekly_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly totals per zone, weeks starting Monday, empty weeks zero."""
    typed = parcels(spark, base_dir).withColumn(
        "week_start", F.date_trunc("week", "day").cast("date"))
    weekly = typed.groupBy("zonecode", "week_start").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("__q"))
    bounds = typed.groupBy("zonecode").agg(F.min("week_start").alias("__lo"),
                                           F.max("week_start").alias("__hi"))
    spine = bounds.select("zonecode", F.explode(
        F.sequence("__lo", "__hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (spine.join(weekly, ["zonecode", "week_start"], "left")
                 .select("zonecode", "week_start",
                         F.coalesce("__q", F.lit(0)).cast("bigint").alias("quantity")))


def running_totals_by_zone(series: DataFrame) -> DataFrame:
    """Running total, previous day's value and day-over-day change per zone.
    The window is partitioned by zone; a zone holds one row per day of its span."""
    w = Window.partitionBy("zonecode").orderBy("day")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("quantity").over(w)
    return series.select("zonecode", "day", "quantity",
                         F.sum("quantity").over(cum).cast("bigint").alias("cumulative"),
                         prev.cast("bigint").alias("previous"),
                         (F.col("quantity") - prev).cast("bigint").alias("change"))


def parcel_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total, previous value and change of the daily series per zone."""
    return running_totals_by_zone(parcel_daily_series(spark, base_dir))


def parcel_zone_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: n, min, max, mean, exact median and sample deviation of the
    reported daily quantities."""
    q = F.col("quantity")
    agg = parcels(spark, base_dir).where(q.isNotNull()).groupBy("zonecode").agg(
        F.count(q).alias("n"), F.min(q).alias("min"), F.max(q).alias("max"),
        F.avg(q).alias("mean"), F.median(q).alias("median"), F.stddev_samp(q).alias("std"))
    return agg


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the parcel jobs return, over the raw view.

_TYPED_PARCELS_SQL = """typed AS (
  SELECT zonecode, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, quanity AS quantity
  FROM parcel_counts
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"""

INGEST_SQL = f"WITH {_TYPED_PARCELS_SQL} SELECT zonecode, day, quantity FROM typed"

ZONE_COUNTS_SQL = """SELECT zonecode, count(*) AS rows, count(date) AS date_count, count(quanity) AS q,
       CAST(sum(quanity) AS BIGINT) AS total FROM parcel_counts GROUP BY zonecode"""

DAILY_SERIES_SQL = f"""WITH {_TYPED_PARCELS_SQL},
daily AS (SELECT zonecode, day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS q FROM typed GROUP BY 1, 2),
bounds AS (SELECT zonecode, min(day) AS lo, max(day) AS hi FROM typed GROUP BY 1),
spine AS (SELECT zonecode, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT s.zonecode, s.day, CAST(coalesce(d.q, 0) AS BIGINT) AS quantity, d.q IS NOT NULL AS reported
FROM spine s LEFT JOIN daily d USING (zonecode, day)"""

WEEKLY_RESAMPLE_SQL = f"""WITH {_TYPED_PARCELS_SQL},
w AS (SELECT zonecode, CAST(date_trunc('week', day) AS DATE) AS week_start, quantity FROM typed),
weekly AS (SELECT zonecode, week_start, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS q FROM w GROUP BY 1, 2),
bounds AS (SELECT zonecode, min(week_start) AS lo, max(week_start) AS hi FROM w GROUP BY 1),
spine AS (SELECT zonecode, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM bounds)
SELECT s.zonecode, s.week_start, CAST(coalesce(k.q, 0) AS BIGINT) AS quantity
FROM spine s LEFT JOIN weekly k USING (zonecode, week_start)"""

RUNNING_TOTALS_SQL = f"""WITH series AS ({DAILY_SERIES_SQL})
SELECT zonecode, day, quantity,
  CAST(sum(quantity) OVER (PARTITION BY zonecode ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
  lag(quantity) OVER (PARTITION BY zonecode ORDER BY day) AS previous,
  quantity - lag(quantity) OVER (PARTITION BY zonecode ORDER BY day) AS change
FROM series"""

ZONE_STATS_SQL = f"""WITH {_TYPED_PARCELS_SQL}
SELECT zonecode, count(quantity) AS n, min(quantity) AS min, max(quantity) AS max,
       avg(quantity) AS mean, CAST(median(quantity) AS DOUBLE) AS median,
       stddev_samp(quantity) AS std
FROM typed WHERE quantity IS NOT NULL GROUP BY zonecode"""


# --------------------------------------------------------------------------- regression

HOLDOUT_START = "2015-07-01"
LAGS = 7


def next_day_rows(series: DataFrame) -> DataFrame:
    """Per zone and day d: label = quantity on d + 1; features = quantities of
    d, d - 1, ..., d - 6, weekday and day of year of d + 1.  Rows without a
    full week of history or without a next day are left out."""
    w = Window.partitionBy("zonecode").orderBy("day")
    lags = {f"lag_{k}": F.lag("quantity", k).over(w).cast("double") for k in range(LAGS)}
    out = series.select(
        "zonecode", F.date_add("day", 1).alias("target_day"),
        F.lead("quantity", 1).over(w).cast("double").alias("label"),
        *[v.alias(k) for k, v in lags.items()])
    out = out.withColumns({"weekday": (F.weekday("target_day") + 1).cast("double"),
                           "day_of_year": F.dayofyear("target_day").cast("double")})
    return out.dropna()


PREDICTORS = [f"lag_{k}" for k in range(LAGS)] + ["weekday", "day_of_year", "zone_mean"]


def regression_parts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training rows before 2015-07-01 and test rows from then on, with ``PREDICTORS`` and ``label``."""
    rows = next_day_rows(parcel_daily_series(spark, base_dir))
    train_cond = F.col("target_day") < F.lit(HOLDOUT_START).cast("date")
    zone_mean = rows.where(train_cond).groupBy("zonecode").agg(
        F.avg("label").alias("zone_mean"))
    # A zone first seen in the test period has the mean of all training rows.
    overall = rows.where(train_cond).agg(F.avg("label").alias("overall"))
    rows = rows.join(zone_mean, "zonecode", "left").crossJoin(F.broadcast(overall)).withColumn(
        "zone_mean", F.coalesce("zone_mean", "overall")).drop("overall").withColumn(
        "part", F.when(train_cond, "train").otherwise("test"))
    rows = materialize(rows, work_path(spark, "parcel_regression_rows"), ROWS_PER_PARTITION)
    return rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")


def _errors(name: str, scored: DataFrame, prediction: str = "prediction") -> tuple:
    m = regression_metrics(scored, "label", prediction).first()
    return name, m["mse"], m["mae"], m["r2"]


def _model_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "model string, mse double, mae double, r2 double")


def parcel_volume_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day volume per zone by least squares, ridge, lasso, forest, boosted trees
    and the mean of the 15 nearest training rows, trained before 2015-07-01 and
    compared after it."""
    train, test = regression_parts(spark, base_dir)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd"),
                      *[F.stddev_pop(c).alias(c) for c in PREDICTORS]).first()
    n, sd = stats["n"], stats["sd"] or 1.0
    models = {
        "least_squares": LinearRegression(regParam=0.0),
        # Penalty alpha on the summed squared error, in Spark's per-row scale.
        "ridge": LinearRegression(regParam=1.0 * sd / n, elasticNetParam=0.0,
                                  standardization=False),
        "lasso": LinearRegression(regParam=1.0, elasticNetParam=1.0, standardization=False),
        "random_forest": RandomForestRegressor(numTrees=100, maxDepth=8, seed=7),
        "boosted_trees": GBTRegressor(maxDepth=5, maxIter=50, stepSize=0.1, seed=7),
    }
    out = [_errors(name, Pipeline(stages=[assembler(PREDICTORS), est]).fit(train).transform(test))
           for name, est in models.items()]
    # Distances on standardised predictors.
    scales = {c: stats[c] for c in PREDICTORS if stats[c]}
    near = nearest_label_mean(train, test, list(scales), "label", ["zonecode", "target_day"], 15,
                              scales=scales, out_col="prediction")
    return _model_table(spark, [*out, _errors("nearest_neighbours", near)])


def parcel_nonlinear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day volume per zone by two neural networks, a Gaussian kernel (random
    Fourier features), one tree, extra trees, and the mean of a lasso and boosted
    trees, on the same rows as ``parcel_volume_regression``."""
    train, test = regression_parts(spark, base_dir)
    if train.limit(1).count() == 0:
        raise ValueError(f"no zone has a week of days before {HOLDOUT_START} to learn from")
    out = [_errors(name, NetworkRegressor(PREDICTORS, hidden, seed=7).fit(train).transform(test))
           for name, hidden in (("mlp_20", (20,)), ("mlp_10_10_10", (10, 10, 10)))]
    waves, names, stats = rbf_features(train, PREDICTORS, 200, 0.02, seed=7)
    kernel = Pipeline(stages=[assembler(names), LinearRegression(regParam=1e-4, elasticNetParam=0.0)]).fit(waves)
    out.append(_errors("rbf", kernel.transform(rbf_features(test, PREDICTORS, 200, 0.02, seed=7, stats=stats)[0])))

    def fitted(estimator) -> DataFrame:
        return Pipeline(stages=[assembler(PREDICTORS), estimator]).fit(train).transform(test)
    out.append(_errors("tree", fitted(DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=20, seed=7))))
    trees = ExtraTrees(PREDICTORS, 100, 7, 10, "variance", tries=len(PREDICTORS), seed=7)
    out.append(_errors("extra_trees", trees.fit(train).transform(test)))
    lasso = Pipeline(stages=[assembler(PREDICTORS), LinearRegression(regParam=2.0, elasticNetParam=1.0, standardization=False, predictionCol="lasso")])
    boosted = Pipeline(stages=[assembler(PREDICTORS), GBTRegressor(maxDepth=5, maxIter=50, stepSize=0.1, seed=7, predictionCol="boosted")])
    both = boosted.fit(train).transform(lasso.fit(train).transform(test).drop("features"))
    out.append(_errors("blend", both.withColumn("prediction", (F.col("lasso") + F.col("boosted")) / 2)))
    return _model_table(spark, out)
