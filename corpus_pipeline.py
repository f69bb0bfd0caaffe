"""Pipeline from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of ``docs``; the last returns pieces of sequences. ``run`` applies them in
order and writes each result as Parquet to the shared checkpoint folder, from
where the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import jaccard_join, language_id, packing, pii, substring_dedup
from flightlens.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    If no document has a label to learn from, all that have a letter are kept.
    """
    dictionaries = language_id.learn_dictionaries(docs.select("text", "lang"))
    if not dictionaries:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language_id.identify_languages(docs, dictionaries).filter(~F.col("rejected")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and those without an id."""
    groups = jaccard_join.near_duplicates(docs)
    firsts = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.withColumn("doc_id", F.col("doc_id").cast("long")).join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.filter(F.col("doc_id").isNull())).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing is left."""
    cut = substring_dedup.remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
