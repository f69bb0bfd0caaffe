"""Numeric arrival-delay regression.

A linear model on departure delay, distance, calendar fields and one-hot
Origin, Dest and FlightNum. Unseen categories map to an extra category that
the encoder drops, so they contribute nothing rather than failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.ml.features import spread

NUMERIC_INPUTS = ["DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear"]
CATEGORY_INPUTS = ["Origin", "Dest", "FlightNum"]


def regression_pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORY_INPUTS]
    hot = [f"{c}_vec" for c in CATEGORY_INPUTS]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORY_INPUTS, outputCols=idx, handleInvalid="keep"),
        # The indexer gives unseen values the last index, which the encoder leaves out: all zero.
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=[*NUMERIC_INPUTS, *hot], outputCol="reg_features"),
        # L-BFGS costs grow linearly with the number of one-hot columns; the
        # normal equations would build a dense square matrix of them.
        LinearRegression(featuresCol="reg_features", labelCol="ArrDelay", predictionCol="Delay",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=100, solver="l-bfgs"),
    ])


def fit_delay_regression(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on training rows with a known ArrDelay; the rows are persisted during the fit."""
    train = spread(rows.where(F.col("ArrDelay").isNotNull())).persist()
    try:
        return regression_pipeline(reg_param).fit(train)
    finally:
        train.unpersist()


def predict_delay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``Delay``, the predicted minutes of arrival delay."""
    return model.transform(rows).drop("Origin_idx", "Dest_idx", "FlightNum_idx", "Origin_vec",
                                      "Dest_vec", "FlightNum_vec", "reg_features")


def rmse(scored: DataFrame) -> float:
    """Root mean squared error of ``Delay`` against ``ArrDelay``."""
    return RegressionEvaluator(labelCol="ArrDelay", predictionCol="Delay", metricName="rmse").evaluate(scored)
