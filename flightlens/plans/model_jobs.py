"""Feature extraction, training, evaluation and model-backed reports.

The delay model is trained once per session and data folder and saved to the
shared checkpoint folder; every job that scores loads it from there, as a
scheduled scoring job loads the model the training job saved.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.delay import delay_class
from flightlens.ml import classifier, features, regression
from flightlens.operators import requests
from flightlens.operators import summaries
from flightlens.session import new_run_dir
from flightlens.sources import tables
from flightlens.sources.jsonl import write_jsonl

_TRAINED: dict[tuple[str, str], str] = {}

SAMPLE_FRACTION, SAMPLE_SEED = 0.1, 27
PREVIEW_FRACTION, PREVIEW_SEED, PREVIEW_ROWS = 0.001, 18, 6
HOLDOUT_FRACTION, HOLDOUT_SEED = 0.2, 42


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_rows(tables.flights(spark, data_dir))


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the delay model trained on ``data_dir``; trains and saves it on first use."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _TRAINED:
        model = classifier.fit_delay_model(training_rows(spark, data_dir))
        path = f"{new_run_dir(spark, 'delay_model')}/model"
        classifier.save_model(model, path)
        _TRAINED[key] = path
    return _TRAINED[key]


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return classifier.load_model(trained_model_path(spark, data_dir))


# --- features ------------------------------------------------------------------

def extract_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sorted feature table and its bzip2 JSON Lines export; return the table.

    Both outputs replace earlier ones and hold the rows in sort order, part
    file by part file. The sorted rows are persisted (spilling to disk) for
    the two writes, so the sort runs once; the export is compressed by the
    executors in parallel, one part per task.
    """
    out = out_dir or new_run_dir(spark, "extract_features")
    rows = features.sort_features(training_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.write.mode("overwrite").parquet(f"{out}/features")
        write_jsonl(rows, f"{out}/features_jsonl", compression="bzip2")
    finally:
        rows.unpersist()
    return spark.read.schema(features.FEATURE_SCHEMA).parquet(f"{out}/features")


def sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10 % sample of the feature rows, the same on any partitioning."""
    return features.sample_training_rows(tables.flights(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of Carrier, Origin, Dest and Route, most frequent first."""
    return classifier.category_vocabularies(training_rows(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model inputs and the label of every training row."""
    rows = training_rows(spark, data_dir)
    return classifier.feature_vectors(rows, classifier.fit_indexes(rows))


def request_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of the prepared requests; unseen values get the extra index."""
    rows = training_rows(spark, data_dir)
    good, _ = requests.prepare_requests(tables.prediction_tasks(spark, data_dir),
                                        tables.flights(spark, data_dir))
    indexed = classifier.fit_indexes(rows).transform(good)
    return indexed.select("RequestId", *classifier.INDEX_COLUMNS)


# --- training and evaluation -----------------------------------------------------

def train_delay_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit, label, fit and save the model; report accuracy and class counts.

    Writes under ``out_dir``: the null audit, the label bins, the fitted model
    (indexes, feature order and forest), the confusion counts, the training
    accuracy and the predicted class counts. Returns the confusion counts.
    """
    out = out_dir or new_run_dir(spark, "train_delay_classifier")
    rows = training_rows(spark, data_dir)
    summaries.null_audit(rows).write.mode("overwrite").json(f"{out}/null_audit")
    classifier.label_bucketizer().write().overwrite().save(f"{out}/label_bins")
    labelled = classifier.with_label(rows)
    model = classifier.fit_delay_model(labelled)
    classifier.save_model(model, f"{out}/model")
    # Later scoring jobs of this session load this model instead of fitting it again.
    _TRAINED.setdefault((spark.sparkContext.applicationId, data_dir), f"{out}/model")
    saved = classifier.load_model(f"{out}/model")
    confusion = classifier.confusion_counts(classifier.score(saved, labelled))
    confusion.write.mode("overwrite").parquet(f"{out}/confusion")
    counts = spark.read.parquet(f"{out}/confusion")
    accuracy_from_confusion(counts).write.mode("overwrite").json(f"{out}/training_accuracy")
    counts.groupBy("Prediction").agg(F.sum("count").alias("count")) \
        .write.mode("overwrite").json(f"{out}/prediction_counts")
    return counts


def accuracy_from_confusion(counts: DataFrame) -> DataFrame:
    """Rows and diagonal share of a (label, prediction, count) table."""
    return counts.agg(F.sum("count").cast("long").alias("rows"),
                      (F.sum(F.when(F.col("ArrDelayBucket") == F.col("Prediction"), F.col("count"))
                             .otherwise(0)) / F.sum("count")).alias("accuracy"))


def _training_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = classifier.with_label(training_rows(spark, data_dir))
    return classifier.confusion_counts(classifier.score(trained_model(spark, data_dir), labelled))


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training rows the trained model classifies correctly (training accuracy)."""
    return accuracy_from_confusion(_training_confusion(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per predicted class."""
    return (_training_confusion(spark, data_dir).groupBy("Prediction")
            .agg(F.sum("count").cast("long").alias("count")))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on a seeded 20 % hold-out of a model fitted on the other 80 %."""
    train, test = features.split_training_rows(tables.flights(spark, data_dir), HOLDOUT_FRACTION, HOLDOUT_SEED)
    train, test = classifier.with_label(train), classifier.with_label(test)
    model = classifier.fit_delay_model(train)
    scored = classifier.score(model, test)
    sizes = train.agg(F.count(F.lit(1)).alias("train_rows")).withColumn("_k", F.lit(1))
    result = (classifier.accuracy(scored).select(F.col("rows").alias("test_rows"), "accuracy")
              .withColumn("_k", F.lit(1)))
    # Both sides are one-row aggregates.
    return sizes.join(F.broadcast(result), "_k").select("train_rows", "test_rows", "accuracy")


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows of a seeded 0.1 % sample of scored rows, by scheduled departure.

    The class of DepDelay stands in for the model's prediction; the sample is
    a hash threshold, and ``orderBy().limit()`` keeps only a per-task top six.
    """
    sampled = (features.sample_training_rows(tables.flights(spark, data_dir), PREVIEW_FRACTION, PREVIEW_SEED)
               .withColumn("Prediction", delay_class("DepDelay")))
    return (sampled.orderBy("CRSDepTime", "Carrier", "FlightNum", "Origin", "Dest")
            .limit(PREVIEW_ROWS)
            .select("CRSDepTime", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay", "ArrDelay",
                    "Prediction"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of the prepared requests from the model in memory and from its reloaded copy."""
    model = classifier.fit_delay_model(training_rows(spark, data_dir))
    good, _ = requests.prepare_requests(tables.prediction_tasks(spark, data_dir),
                                        tables.flights(spark, data_dir))
    path = f"{new_run_dir(spark, 'model_roundtrip')}/model"
    classifier.save_model(model, path)
    reloaded = classifier.load_model(path)
    before = classifier.score(model, good).select("RequestId", F.col("Prediction").alias("before"))
    after = classifier.score(reloaded, good).select("RequestId", F.col("Prediction").alias("after"))
    return before.join(after, "RequestId")


def regress_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay in minutes for every prepared request."""
    model = regression.fit_delay_regression(training_rows(spark, data_dir))
    good, _ = requests.prepare_requests(tables.prediction_tasks(spark, data_dir),
                                        tables.flights(spark, data_dir))
    return regression.predict_delay(model, good).select("RequestId", "Delay")
