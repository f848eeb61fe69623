"""Model fitting helpers on top of ``pyspark.ml``.

Features stay scalar columns until the estimator; ``assembled`` adds the
vector.  Saved models carry their feature list and parameters beside them, and
``fit_or_load`` refuses a saved model whose list or parameters differ.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assembler(features: list[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="keep")


def scaled_logistic(features: list[str], reg: float, l1_ratio: float, max_iter: int = 100,
                    label: str = "label") -> Pipeline:
    """Standardise (statistics of the fitting rows only), then elastic-net
    logistic regression."""
    return Pipeline(stages=[
        assembler(features, "raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                       withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                           regParam=reg, elasticNetParam=l1_ratio, standardization=False),
    ])


def positive_probability(scored: DataFrame, name: str = "probability_1") -> DataFrame:
    """Probability of class 1 as a plain double column."""
    return scored.withColumn(name, vector_to_array("probability")[1])


def timed_fit(estimator: Estimator, df: DataFrame):
    """Fit and return (model, seconds)."""
    start = time.perf_counter()
    model = estimator.fit(df)
    return model, time.perf_counter() - start


def _meta_path(path: str) -> str:
    return path.rstrip("/") + "_meta"


def save_with_meta(spark: SparkSession, model: PipelineModel, path: str,
                   features: list[str], params: dict) -> None:
    """Save a fitted pipeline and, beside it, its feature list and parameters."""
    model.write().overwrite().save(path)
    meta = json.dumps({"features": list(features), "params": params}, sort_keys=True)
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite") \
        .text(_meta_path(path))


def load_meta(spark: SparkSession, path: str) -> dict | None:
    """Feature list and parameters of a saved model; None if nothing is saved there."""
    try:
        rows = spark.read.text(_meta_path(path)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(rows[0]["value"]) if rows else None


def load_checked(spark: SparkSession, path: str, features: list[str],
                 params: dict | None = None) -> PipelineModel:
    """Load a saved model, refusing one built on other features or parameters."""
    meta = load_meta(spark, path)
    if meta is None:
        raise FileNotFoundError(f"no saved model at {path}")
    if meta["features"] != list(features):
        raise ValueError("saved model was fitted on a different feature list")
    if params is not None and meta["params"] != params:
        raise ValueError("saved model was fitted with different parameters")
    return PipelineModel.load(path)


def fit_or_load(spark: SparkSession, path: str, features: list[str], params: dict,
                fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Reuse the model saved at ``path`` when its features and parameters match;
    fit and save when nothing is saved; refuse a mismatching saved model."""
    meta = load_meta(spark, path)
    if meta is None:
        model = fit()
        save_with_meta(spark, model, path, features, params)
        return model
    return load_checked(spark, path, features, params)


def fill_missing(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(value)) for c in cols})
