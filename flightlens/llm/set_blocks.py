"""Exact set comparisons, many at a time: visitors against the members of a home.

A home gathers texts that may be similar to each other. A visitor is compared with
all members of a home at once, through an index from tokens to members. Only links
between different components come back, and components that a link has joined count as
one from then on. So neither the pairs of a large group nor its links are ever written
out, but at most one link for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import give_back_memory, id_and_text, likely_in, map_rows, window_hashes, word_hashes, written
from flightlens.operators.joins import join_checked

#: Tokens of members, and number of visitors, that one cell of a home holds; larger homes have several cells.
CELL_TOKENS, CELL_VISITORS = 2_000_000, 5_000
#: Bits that stand for a token set where it meets others.
MARKS = 128


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; fewer words make one shingle; A-Z in lower case."""
    words = word_hashes(text.encode().lower().split())
    return np.unique(window_hashes(words, min(width, len(words)) or 1))


def set_name(tokens: np.ndarray) -> int:
    """Name of a token set: equal sets have equal names."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def marks(tokens: np.ndarray) -> tuple[int, int]:
    """``MARKS`` bits of a sorted token set: its tokens are dealt over as many bins, and the smallest of each gives a bit.

    Two sets of Jaccard similarity s differ in each of them with a probability of (1 - s) / 2 at most.
    """
    first = np.zeros(MARKS, np.uint64)
    # Of several tokens in a bin the last one written stays, which is the smallest.
    first[(tokens % np.uint64(MARKS))[::-1].astype(np.int64)] = tokens[::-1]
    low, high = np.packbits((first >> np.uint64(30)).astype(np.uint8) & 1).view(np.int64).tolist()
    return low, high


class Members:
    """Members of a home, indexed by token, and which components the links found so far have joined."""

    def __init__(self, names: list[int], components: list[int], sets: list[np.ndarray]):
        self.names, self.roots = np.array(names, np.int64), np.array(components, np.int64)
        self.joined: dict[int, int] = {}
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owners = tokens[order], owners[order]

    def root(self, component: int) -> int:
        """The component that ``component`` has become part of."""
        way = []
        while component in self.joined:
            way.append(component)
            component = self.joined[component]
        self.joined.update(dict.fromkeys(way, component))
        return component

    def links(self, name: int, component: int, own: np.ndarray, percent: int) -> list[tuple[int, int]]:
        """(name, member) for one similar member of each other component; all these are one component afterwards."""
        low, high = np.searchsorted(self.tokens, own), np.searchsorted(self.tokens, own, side="right")
        counts = high - low
        places = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(self.owners[places], minlength=len(self.names))
        similar = 100 * shared >= percent * (self.sizes + len(own) - shared)
        root = self.root(component)
        found = np.flatnonzero(similar & (self.roots != root))
        others, first = np.unique(self.roots[found], return_index=True)
        if len(others):
            self.joined.update(dict.fromkeys(others.tolist(), root))
            self.roots[np.isin(self.roots, others)] = root
        return [(name, int(m)) for m in self.names[found[first]]]


def _cells(rows: DataFrame) -> DataFrame:
    """Rows (home, visitor, id, component, size, ...) copied to each cell where they are needed."""
    sums = rows.groupBy("home").agg(
        F.sum(F.when(~F.col("visitor"), F.col("size"))).alias("tokens"), F.count_if("visitor").alias("visitors"))
    over = F.greatest(F.ceil(F.col("tokens") / CELL_TOKENS), F.lit(1)).cast("int")
    across = F.greatest(F.ceil(F.col("visitors") / CELL_VISITORS), F.lit(1)).cast("int")
    joined = rows.join(sums.select("home", over.alias("over"), across.alias("across")), "home")
    dealt = F.xxhash64("id")
    row = F.when(F.col("visitor"), F.sequence(F.lit(0), F.col("over") - 1)).otherwise(F.array(F.pmod(dealt, "over").cast("int")))
    column = F.when(F.col("visitor"), F.array(F.pmod(dealt, "across").cast("int"))).otherwise(F.sequence(F.lit(0), F.col("across") - 1))
    return joined.withColumn("row", F.explode(row)).withColumn("column", F.explode(column)).drop("over", "across", "size")


def similar_across(documents: DataFrame, rows: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links (a, b) between visitors and members of their homes whose Jaccard similarity reaches ``threshold``.

    ``rows`` has home, visitor (boolean), id, doc_id and class of a text (the name of its
    tokens), component, and size (number of tokens). Texts are read again, so that only ids are
    shuffled up to here. Links that join nothing new within a cell are left out.
    """
    percent = round(100 * threshold)
    placed = written(_cells(rows))
    texts = likely_in(id_and_text(documents), "doc_id", placed)

    def whole(batch: pd.DataFrame) -> pd.DataFrame:
        found = [shingles(t, width) for t in batch["text"]]
        return pd.DataFrame({"doc_id": batch["doc_id"], "class": [set_name(s) for s in found], "all": [s.view(np.int64) for s in found]})

    sets = map_rows(texts, whole, "doc_id long, class long, all array<long>")
    filled = join_checked(sets, placed, ["doc_id", "class"])
    key = ["home", "row", "column"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held, members = None, [], None
        for batch in batches:
            out: list[tuple[int, int]] = []
            for home, row, column, visitor, name, component, tokens in batch.itertuples(index=False):
                if cell != (home, row, column):
                    cell, held, members = (home, row, column), [], None
                if not visitor:
                    held.append((name, component, np.asarray(tokens, np.int64)))
                elif held:
                    members = members or Members(*map(list, zip(*held, strict=True)))
                    out += members.links(name, component, np.asarray(tokens, np.int64), percent)
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
        give_back_memory()

    ordered = filled.select(*key, "visitor", "id", "component", "all").repartition(*key).sortWithinPartitions(*key, "visitor")
    return ordered.mapInPandas(compare, "a long, b long").distinct()
