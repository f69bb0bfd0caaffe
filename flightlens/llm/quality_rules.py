"""Quality rules kept as a ledger: every rule is evaluated once, and policies only read its bits.

``measure`` stores each document's measurements and a mask with one bit for each
rule that fails. A policy is a named set of rules; changing it, or asking what a
single rule costs, needs no second look at the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import covered, id_and_text, map_rows, window_hashes, word_hashes

#: Rule names and SQL conditions over the measurements, true where a document fails. Bits follow this order; add at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "table_cells": "5 * n_bare_marks > n_words",
    "stuttering": "5 * n_stutters > n_words",
    "word_length": "word_chars > 25 * n_words or word_chars < 2 * n_words",
}

#: Versions of the policy: the rules under which a document is dropped. Published versions don't change.
POLICIES = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "symbols", "repeated_lines", "shouting", "table_cells", "stuttering", "word_length"),
}

_SYMBOLS = b"#*$%&|<>"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_bare_marks", "n_stutters"]


def policy_mask(version: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _measurements(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()]
    hashes = word_hashes(words)
    windows = window_hashes(hashes, 8)
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = int(covered(np.flatnonzero(times[where] > 1), 8, len(words)).sum()) if len(windows) else 0
    continuing = np.count_nonzero((np.frombuffer(b"".join(words), np.uint8) & 0xC0) == 0x80)
    upper = sum(len(w) > 1 and w.isupper() for w in text.split())
    bare = sum(not any(c.isalnum() for c in w.decode()) for w in words if len(w) < 4)
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    return len(words), sum(map(len, words)) - int(continuing), symbols, len(lines) - len(set(lines)), repeated, len(lines), upper, bare, int(np.count_nonzero(hashes[1:] == hashes[:-1]))


def measure(documents: DataFrame) -> DataFrame:
    """The ledger: doc_id, measurements and ``failures``, one bit for each rule in ``RULES``.

    n_words, word_chars (code points in words), n_symbols (characters of ``[#*$%&|<>]``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line),
    n_repeat_words (words in 8-word windows that occur twice or more), n_upper_words,
    n_bare_marks (words of up to three bytes without letter or digit), n_stutters (words
    equal to the one before). A row for each input row; null and empty texts measure zero throughout.
    """

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame([_measurements(t) for t in batch["text"]], columns=_MEASURES, dtype="int64")
        found.insert(0, "doc_id", batch["doc_id"].to_numpy())
        return found

    ledger = map_rows(id_and_text(documents), run, "doc_id long, " + ", ".join(f"{m} long" for m in _MEASURES))
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return ledger.withColumn("failures", mask)


def apply_policy(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """Add ``kept``: no rule of the policy fails."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(policy_mask(version)) == 0)


def ablation(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """For each rule of a policy: n_failing, and n_only, the documents that would be kept without it."""
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failing")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).alias("bit")) for bit, rule in enumerate(RULES) if rule in POLICIES[version]]
    rows = patterns.select("failing", "n", F.explode(F.array(*rules)).alias("r"))
    failing = F.col("failing").bitwiseAND(F.col("r.bit")) != 0
    return rows.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("n_failing"),
        F.sum(F.when(F.col("failing") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )
