"""Removal of long passages that an earlier document already holds.

Suffixes (a document's words from some position on) that begin with the same
``window`` words mark a repeat. They are found in suffix trees, one for each
group of suffixes with a common prefix, where every node at least ``window``
words deep with leaves in two documents is a maximal repeat:

1. Each window of words has an anchor, its smallest hash of ``PREFIX`` adjacent
   words, so equal windows have equal anchors. An anchor that occurs in one text
   only has no deep node with two leaves; its suffixes are left out.
2. Suffixes meet by anchor, as the words around it. Several groups share a task,
   which builds their tree from the depth that matters.
3. A group of over ``GROUP_LIMIT`` occurrences doesn't fit one tree. Its suffixes
   get longer prefixes, up to the whole window. Such a prefix is a node by
   itself, and its smallest document is an ordinary aggregate, combined before
   the shuffle.

Texts that are exact copies of an earlier one are set aside first: all their
windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import covered, id_and_text, likely_in, map_rows, sliding_min, window_hashes, word_hashes, written

PREFIX = 10
GROUP_LIMIT = 500
#: Words that one in-memory tree holds, apart from its last group.
TREE_WORDS = 300_000

KEY = ["doc_id", "row"]


def window_anchors(words: list[bytes], window: int) -> np.ndarray:
    """Anchor of the window that starts at each word."""
    prefix = min(PREFIX, window)
    return sliding_min(window_hashes(word_hashes(words), prefix), window - prefix + 1).astype(np.int64)


def _anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    def anchors(batch: pd.DataFrame) -> pd.DataFrame:
        found = [np.unique(window_anchors(t.encode().split(), window)) for t in batch["text"]]
        return batch[["doc_id", "row"]].assign(anchors=found)

    rows = map_rows(texts.select("doc_id", "row", "text"), anchors, "doc_id long, row long, anchors array<long>")
    return rows.select("doc_id", "row", F.explode("anchors").alias("anchor"))


def _suffix_rows(texts: DataFrame, window: int) -> DataFrame:
    """Suffixes whose anchor is shared. ``words`` holds the text around an anchor; with long prefixes it is null."""

    def suffixes(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc, row, text, anchors, large in batch.itertuples(index=False):
            words = text.encode().split()
            own = window_anchors(words, window)
            anchors = np.asarray(anchors, np.int64)
            shared = np.isin(own, anchors)
            edges = np.flatnonzero(np.diff(own)) + 1
            deep = set(anchors[np.asarray(large, bool)].tolist())
            labels = window_hashes(word_hashes(words), window).astype(np.int64) if deep else own
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(own)], strict=True):
                if not shared[start]:
                    continue
                if int(own[start]) in deep:
                    rows.extend((int(labels[i]), doc, row, i, 1, None) for i in range(start, end))
                else:
                    rows.append((int(own[start]), doc, row, start, end - start, b" ".join(words[start : end + window - 1])))
        return pd.DataFrame(rows, columns=["prefix", "doc_id", "row", "start", "suffixes", "words"])

    return map_rows(texts, suffixes, "prefix long, doc_id long, row long, start int, suffixes int, words binary")


def repeated_leaves(group: pd.DataFrame, window: int) -> pd.DataFrame:
    """Suffixes below a deep node of the group's suffix tree that has a leaf in a smaller document.

    The leaves are sorted by their first ``window`` words (by hash, then checked
    word by word), so that each deep node is a run of adjacent leaves.
    """
    parts = [w.split() for w in group["words"]]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    words = [w for p in parts for w in p]
    hashes = word_hashes(words)
    offsets = np.cumsum(sizes) - sizes
    counts = group["suffixes"].to_numpy(np.int64)
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(offsets, counts) + steps
    docs = np.repeat(group["doc_id"].to_numpy(np.int64), counts)
    starts = np.repeat(group["start"].to_numpy(np.int64), counts) + steps
    rows = np.repeat(group["row"].to_numpy(np.int64), counts)
    labels = window_hashes(hashes, window)[at]
    order = np.lexsort((docs, labels))
    at, docs, rows, starts, labels = at[order], docs[order], rows[order], starts[order], labels[order]
    same = labels[1:] == labels[:-1]
    pairs = np.flatnonzero(same)
    for depth in range(window):
        same[pairs] &= hashes[at[pairs] + depth] == hashes[at[pairs + 1] + depth]
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    smallest = np.repeat(docs[first], np.diff([*first, len(docs)]))
    later = docs > smallest
    return pd.DataFrame({"doc_id": docs[later], "row": rows[later], "start": starts[later].astype(np.int32)})


def _tree_repeats(suffixes: DataFrame, window: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            batch = batch.reset_index(drop=True)
            size += int(batch["words"].str.len().sum()) // 5
            if size > TREE_WORDS:
                border = int(batch["prefix"].searchsorted(batch["prefix"].iloc[-1]))
                if border or (held and held[-1]["prefix"].iloc[-1] != batch["prefix"].iloc[0]):
                    yield repeated_leaves(pd.concat([*held, batch[:border]]), window)
                    held, size = [], 0
                    batch = batch[border:]
            held.append(batch)
        if held and sum(map(len, held)):
            yield repeated_leaves(pd.concat(held), window)

    rows = suffixes.filter(F.col("words").isNotNull()).repartition("prefix").sortWithinPartitions("prefix")
    return rows.mapInPandas(build, "doc_id long, row long, start int")


def _node_repeats(suffixes: DataFrame) -> DataFrame:
    """Repeats under prefixes as long as the window."""
    leaves = suffixes.filter(F.col("words").isNull()).select("prefix", "doc_id", "row", "start")
    nodes = leaves.groupBy("prefix").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
    nodes = nodes.filter("smallest < largest").drop("largest")
    return leaves.join(nodes, "prefix").filter("doc_id > smallest").select("doc_id", "row", "start")


def repeated_windows(texts: DataFrame, window: int = 50, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """One row for each document with repeats: doc_id, row, copy (all of it repeats), starts of its repeated windows.

    ``texts`` has doc_id and text without nulls, and ``row``, which tells texts with the same doc_id apart.
    """
    digests = texts.select("doc_id", "row", F.unhex(F.md5("text")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = digests.join(firsts, "digest").filter("doc_id > first").select(*KEY).distinct()
    anchors = _anchor_rows(texts, window).join(copies, KEY, "left_anti")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    shared = shared.filter("a < b").select("anchor", (F.col("n") > group_limit).alias("large"))
    of_document = anchors.join(shared, "anchor").groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "large")).alias("found"))
    of_document = written(of_document)
    with_anchors = likely_in(texts, "doc_id", of_document).join(of_document, KEY).select(*KEY, "text", "found.anchor", "found.large")
    suffixes = written(_suffix_rows(with_anchors, window))
    repeats = _tree_repeats(suffixes, window).unionByName(_node_repeats(suffixes))
    starts = repeats.groupBy(*KEY).agg(F.collect_set("start").alias("starts"), F.lit(False).alias("copy"))
    whole = copies.select(*KEY, F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy"))
    return starts.unionByName(whole)


def remove_repeats(documents: DataFrame, window: int = 50, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Documents without the words of repeated windows.

    A window is ``window`` consecutive words; each word of a window that also
    starts in a document with a smaller doc_id goes, judged on the input. Returns
    the columns of ``documents``, with n_words and n_removed. Where nothing was
    removed, text is as it was (null: empty), else the kept words joined by spaces.
    Rows with the same doc_id don't count as repeats of each other; rows without
    doc_id are kept whole.
    """
    row = F.xxhash64(F.coalesce("text", F.lit(""))).alias("row")
    known = id_and_text(documents).filter(F.col("doc_id").isNotNull()).withColumn("row", F.xxhash64("text"))
    repeats = repeated_windows(known, window, group_limit)
    inputs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row, F.struct("*").alias("input"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        out = []
        for text, own, copy in zip(texts, starts, copies, strict=True):
            words, removed = text.encode().split(), 0
            if len(words) >= window and own is not None:
                gone = np.ones(len(words), bool) if copy else covered(np.asarray(own, np.int64), window, len(words))
                removed = int(gone.sum())
                text = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g).decode()
            out.append((len(words), removed, text))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    joined = inputs.join(repeats, KEY, "left")
    # Else a filter on the counts would cut each text a second time, in a Python worker of its own.
    once = cut.asNondeterministic()
    done = joined.select("input", once(F.coalesce("input.text", F.lit("")), "starts", F.coalesce("copy", F.lit(False))).alias("cut"))
    kept = [F.col("input")[c].alias(c) for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    return done.select(*kept, "cut.text", "cut.n_words", "cut.n_removed")
