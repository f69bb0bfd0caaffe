"""Corpus jobs of (spark, data_dir): each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import byte_bpe, fingerprints, jaccard_join, language_id, packing, pii, quality_rules, sketch_join, substring_dedup, token_counts, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Stable fold of a document from its id; rows without an id are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(0))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeat an earlier document's passage, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside fold 2 of 4."""
    documents = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    dictionaries = language_id.learn_dictionaries(documents.filter(~held_out).select("text", "lang"))
    found = language_id.identify_languages(documents.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    return fingerprints.compare_edits(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of each document, whether it fails the base rules, and the current policy's verdict."""
    judged = quality_rules.apply_policy(quality_rules.measure(_table(spark, data_dir, "documents")))
    base = F.col("failures").bitwiseAND(quality_rules.policy_mask("base")) != 0
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, base.alias("base_failed"), "kept", "failures")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether there are more than 2048."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document."""
    return pii.find_personal_data(_table(spark, data_dir, "documents"))


def encode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled documents outside fold 1 of 3."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled = documents.filter(~held_out).join(labels, "doc_id").select("text", "toxic")
    found = toxicity.score_toxicity(documents, toxicity.learn_stems(labelled), toxicity.learn_threats(labelled))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def group_sketched_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates (word pairs, similarity 0.8) of each document, and whether it is the one to keep."""
    return sketch_join.near_duplicates(_table(spark, data_dir, "documents"))
