"""Regression of a batch's defect rate on the feature matrix.

A linear model with a penalty on its weights: lines and models enter as
categories, missing sensor values as the mean of the training rows with a
flag. All of that is part of the fitted pipeline, so a saved model scores new
batches alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.plans.features import FEATURE_COLUMNS

TARGETS = ("defect_rate_pct", "qty_failed")
CATEGORIES = ("line_id", "model_id")
IDENTIFIERS = ("prod_id", "batch_src_id", "order_src_id")
QUANTITIES = [c for c in FEATURE_COLUMNS if c not in TARGETS + CATEGORIES + IDENTIFIERS]
PENALTY = 10.0


def fit_defect_rate(features: DataFrame, penalty: float = PENALTY) -> PipelineModel:
    """A model of ``defect_rate_pct`` from the other columns of the feature matrix but identifiers and ``qty_failed``."""
    means = features.agg(*[F.avg(c).alias(c) for c in QUANTITIES], F.count("defect_rate_pct").alias("n")).first()
    if not means["n"]:
        raise ValueError("no batch with a defect rate to learn from")
    filled = [f"coalesce(double({c}), {float(means[c] or 0)!r}D) AS x_{c}" for c in QUANTITIES]
    names = [f"string({c}) AS c_{c}" for c in CATEGORIES]
    prepare = SQLTransformer(statement=f"SELECT *, {', '.join(filled + names)}, double(temp_avg IS NULL) AS x_no_temp, double(voltage_avg IS NULL) AS x_no_voltage FROM __THIS__")
    index = StringIndexer(inputCols=[f"c_{c}" for c in CATEGORIES], outputCols=[f"i_{c}" for c in CATEGORIES], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"v_{c}" for c in CATEGORIES])
    inputs = [f"x_{c}" for c in QUANTITIES] + ["x_no_temp", "x_no_voltage", *encode.getOutputCols()]
    regression = LinearRegression(featuresCol="features", labelCol="label", predictionCol="raw", regParam=penalty, solver="normal")
    stages = [prepare, index, encode, VectorAssembler(inputCols=inputs, outputCol="features"), regression]
    return Pipeline(stages=stages).fit(features.withColumn("label", F.col("defect_rate_pct").cast("double")))


def predict_defect_rate(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``predicted_pct``, between 0 and 100."""
    return model.transform(features).select(*features.columns, F.least(F.greatest("raw", F.lit(0.0)), F.lit(100.0)).alias("predicted_pct"))
