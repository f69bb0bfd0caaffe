"""Near-duplicate documents from bottom-k sketches.

A document's sketch is the ``KEPT`` smallest values of one hash over its distinct word
shingles. Unrelated texts share single word pairs by chance, the more of them the larger
the corpus. So the sketch is looked up by every two adjacent values. Where two documents
share most shingles, many values that are adjacent in their union's sketch are shared, and
these are adjacent in both. Inverted lists of the rarest such couples bring similar documents
together, and the full shingle sets confirm each link (see ``linking``). Texts with the same
shingles form one class.

Each document also has 128 bits that tell unlike sets apart where they meet, before
their texts are read.

A pair at the threshold is missed with a probability under 1e-11.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.linking import CERTAINTY, join_groups, shared_values
from flightlens.llm.set_blocks import marks, set_name, shingles
from flightlens.llm.texts import id_and_text, map_rows, window_hashes, written


KEPT = 80
#: Similarity from which on sets share enough adjacent values; below, single ones are looked up.
ADJACENT = 0.7


def least_adjacent(threshold: float) -> int:
    """Adjacent values that two similar sets share at least in their union's sketch, but for a negligible probability.

    Each value of the union is shared with a probability of ``threshold`` at least.
    """
    # Probability of each number of shared couples so far, where the last value is or isn't shared.
    last, other = np.zeros(KEPT), np.zeros(KEPT)
    other[0] = 1
    for _ in range(KEPT):
        last, other = threshold * (other + np.append(0, last[:-1])), (1 - threshold) * (last + other)
    return int(np.searchsorted(np.cumsum(last + other), math.exp(-CERTAINTY), "right"))


def shared_couples(threshold: float) -> Column:
    """Couples that a set of ``size`` tokens shares with any similar one at least; small sets are in their sketches as a whole."""
    return F.least(F.greatest(F.ceil(F.col("size") * (2 * threshold - 1) - 1 - 1e-9), F.lit(1)), F.lit(least_adjacent(threshold)))


def near_duplicates(documents: DataFrame, width: int = 2, threshold: float = 0.8) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    itself included) and kept (whether it is that document), a row for each input row.
    A-Z count as lower case. A text with fewer than ``width`` words is one shingle. Null
    and empty texts have none and link with nothing. Rows that share a doc_id are judged
    by their own texts. A row without doc_id is only recognised as a copy of another.
    """

    together, needed = (2, shared_couples(threshold)) if threshold >= ADJACENT else (1, shared_values(KEPT, threshold))

    def sketch(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc, text in batch.itertuples(index=False):
            tokens = shingles(text, width)
            rows.append((doc, set_name(tokens), len(tokens), window_hashes(tokens[:KEPT], together).view(np.int64), *marks(tokens)))
        return pd.DataFrame(rows, columns=["doc_id", "class", "size", "kept0", "mark0", "mark1"])

    rows = map_rows(id_and_text(documents), sketch, "doc_id long, class long, size long, kept0 array<long>, mark0 long, mark1 long")
    found = join_groups(documents, written(rows.withColumn("id", F.monotonically_increasing_id())), needed, width, threshold)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
