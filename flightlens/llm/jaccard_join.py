"""Near-duplicate documents: an n-gram Jaccard join with prefix filters under several token orders.

A document's tokens are its distinct word shingles. Texts with the same tokens form one
class, and only classes are compared. Two classes whose similarity reaches the threshold
share at least a known number of tokens, so under any order of all tokens they share
some within a short prefix. Orders are made in two ways:

* each of the hashes in ``ORDERS`` puts all tokens in an order of its own, and the first
  ``KEPT`` stand for a class; a smaller class is there as a whole;
* among these, tokens are taken rarest first, so a passage that many different
  documents quote brings nobody together.

A pair has to share enough prefix tokens under every one of the orders before it is
compared by all its tokens (see ``linking``). For classes larger than ``KEPT`` the least
number of shared tokens is a tail bound: a pair at the threshold is missed with a
probability below 1e-11, like that of a hash collision. Smaller ones are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.linking import join_groups, shared_values
from flightlens.llm.set_blocks import set_name, shingles
from flightlens.llm.texts import id_and_text, map_rows, written

KEPT = 64
#: Odd factors: multiplied with a token's hash, each puts all tokens in another order.
ORDERS = (1, 0xD6E8FEB86659FD93)


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns doc_id, n_shingles and component_id (the smallest doc_id reachable over
    links, itself included), a row for each input row. Null and empty texts have no
    shingles and link with nothing. Rows that share a doc_id are judged by their own texts.
    A row without doc_id is only recognised as a copy of another.
    """
    columns = [f"kept{i}" for i in range(len(ORDERS))]

    def sample(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc, text in batch.itertuples(index=False):
            tokens = shingles(text, width)
            first = [np.sort(tokens * np.uint64(factor))[:KEPT].view(np.int64) for factor in ORDERS]
            rows.append((doc, set_name(tokens), len(tokens), *first))
        return pd.DataFrame(rows, columns=["doc_id", "class", "size", *columns])

    arrays = ", ".join(f"{c} array<long>" for c in columns)
    rows = map_rows(id_and_text(documents), sample, f"doc_id long, class long, size long, {arrays}")
    return join_groups(documents, written(rows.withColumn("id", F.monotonically_increasing_id())), shared_values(KEPT, threshold), width, threshold)
