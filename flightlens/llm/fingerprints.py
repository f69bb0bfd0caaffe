"""Fingerprints of documents as sums, so that order doesn't matter and parts can be added or taken away.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, modulo a power of two in every place. Adding or removing
a paragraph adds or subtracts its vector. A second group of places sums vectors of
+1 and -1 for short pieces of the paragraphs, cut where a word's hash says so. The
mean square of a difference there estimates how many pieces two documents don't share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import id_and_text, word_hashes

#: Places of 32 bits: for equality, and for likeness.
EXACT, LIKE = 64, 128
#: Mean words in a piece.
PIECE = 8
ROWS_IN_BUCKET = 2_000
MAX_BUCKETS = 10_000


def fingerprint(text: str) -> np.ndarray:
    """EXACT + LIKE places of 32 bits for a whole text; all zero for an empty one."""
    lines = text.encode().split(b"\n") if text else []
    exact = b"".join(hashlib.shake_128(line).digest(2 * EXACT) for line in lines)
    total = np.frombuffer(exact, "<u2").reshape(-1, EXACT).sum(axis=0, dtype=np.uint32)
    words, starts = [], []
    for line in lines:
        starts.append(len(words))
        words += line.split(b" ")
    if not words:
        return np.zeros(EXACT + LIKE, np.uint32)
    hashes = word_hashes(words)
    cuts = np.flatnonzero(hashes % np.uint64(PIECE) == 0) + 1
    firsts = np.unique(np.concatenate([starts, cuts[cuts < len(words)]]).astype(np.int64))
    place = np.arange(len(words)) - np.repeat(firsts, np.diff([*firsts, len(words)]))
    mixed = hashes * (2 * place.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    pieces = np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), firsts)
    signs = np.zeros(LIKE, np.int64)
    for i in range(LIKE // 64):
        bits = (pieces + np.uint64(i + 1)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        bits ^= bits >> np.uint64(32)
        ones = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        signs[64 * i : 64 * i + 64] = 2 * ones - len(pieces)
    return np.concatenate([total, signs.astype(np.uint32)])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of pieces that two documents have in common, from 0 to 1; equal fingerprints give 1."""
    if np.array_equal(one, other):
        return 1.0
    a, b, apart = (np.square(x[EXACT:].astype(np.int32).astype(float)).mean() for x in (one, other, one - other))
    return float(min(1.0, max(0.0, 1 - apart / (a + b)))) if a + b else 0.0


def as_text(places: np.ndarray) -> str:
    return places.astype("<u4").tobytes().hex()


def with_next(texts: DataFrame) -> DataFrame:
    """Texts dealt so that each task meets documents in descending doc_id, each followed by its next.

    Documents are dealt by ranges of doc_id. The first of each range is also sent, as
    a guest, to the range before it (that of the last range: the whole order is a ring).
    Columns: bucket, guest, doc_id, text; partitions are sorted.
    """
    keyed = texts.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("tie", F.xxhash64("text"))
    counted = keyed.agg(F.count("*"), F.min("key"), F.max("key")).first()
    buckets = min(MAX_BUCKETS, counted[0] // ROWS_IN_BUCKET + 1)
    cuts = keyed.agg(F.percentile_approx("key", [i / buckets for i in range(1, buckets)], 100 * buckets)).first()[0] if buckets > 1 else [0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="as_double", outputCol="bucket").transform(keyed.withColumn("as_double", F.col("key").cast("double")))
    dealt = dealt.withColumn("bucket", F.col("bucket").cast("int")).drop("as_double")
    first = F.min(F.struct((-F.col("key").cast("decimal(20,0)")).alias("down"), "tie"))
    heads = sorted((r.bucket, int(-r.head.down), r.head.tie) for r in dealt.groupBy("bucket").agg(first.alias("head")).collect())
    # At most MAX_BUCKETS rows, one for each range.
    hosts = [(heads[(i + 1) % len(heads)][0], key, tie) for i, (_, key, tie) in enumerate(heads)]
    guests = F.broadcast(texts.sparkSession.createDataFrame(hosts, "host int, key long, tie long"))
    places = F.array(F.struct("bucket", F.lit(False).alias("guest")), F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest")))
    rows = dealt.join(guests, ["key", "tie"], "left").select("key", "tie", "doc_id", "text", F.explode(places).alias("place"))
    rows = rows.filter("place.bucket is not null").select("place.bucket", "place.guest", "key", "tie", "doc_id", "text")
    ordered = rows.repartition("bucket").sortWithinPartitions("bucket", "guest", F.desc("key"), "tie")
    return ordered.select("bucket", "guest", "doc_id", "text")


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they and the next document are.

    The edited copy has its last third replaced by as many first characters (or all) of
    the next document in descending doc_id; the first follows the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    A row for each input row. Null text counts as empty, a null doc_id as the smallest,
    and documents with the same doc_id follow each other in a fixed order.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for bucket, guest, doc, text in batch.itertuples(index=False):
                if guest and (held is None or held[0] != bucket):
                    continue
                own = fingerprint(text)
                if held is not None and held[0] == bucket:
                    _, before, old, places = held
                    replaced = len(old) // 3
                    edited = old[: len(old) - replaced] + text[:replaced]
                    changed = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((before, len(old), digest, as_text(places), as_text(changed), likeness(places, changed), likeness(places, own)))
                held = None if guest else (bucket, doc, text, own)
            out = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(id_and_text(documents)).mapInPandas(compare, schema)
