"""Packing of documents into training sequences with a steady mixture of sources.

Each source is a queue of its documents' tokens. Deficit round-robin serves the
queues: in every window of ``LENGTH`` tokens a source is due its share of the
target mixture, and what rounding leaves it short is carried into the next window.
With shares in proportion to the queues' lengths, all end together and no window
but the last is short. The largest sources are queues of their own. The others
share one more, which is itself a mixture of queues, as deep as their number needs,
so that every source is spread over all windows. The deficits at the start of any
window follow from its number alone, so every task finds the windows of its own
documents, and nothing is passed from task to task but the queues' lengths.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from flightlens.llm.texts import WordTable, give_back_memory, map_rows, tokenizer_path, written
from flightlens.operators.joins import join_checked

LENGTH = 4096
END = 2
#: Sources with a queue of their own, by number of tokens; all others share one.
QUEUES = 63
#: Queues in a shared queue, about: sources are dealt to them by a hash.
INNER = 64
#: Bytes of text whose new words are given to the tokenizer together.
TOGETHER = 1 << 20
#: Words in one call of the tokenizer, whose answers take a hundred times their size.
CALL = 16384


#: A sentence or clause mark behind a word, which is a token of its own.
MARK = re.compile(rb"([.,;:!?])(?<=[0-9a-z].)(?=\s|\Z)")
#: Words that the tokenizer's normalizer and pre-tokenizer leave as they are.
PLAIN = re.compile("[a-zß-öø-ÿ]+")


class WordIds:
    """Ids of texts by a vocabulary in lower case whose words have marked ends.

    Such a tokenizer cuts at white space, so a text's ids are those of its words. Each
    different word is encoded once, many at a time, and goes by a number from then on. To
    keep different words few, A-Z are put in lower case first and marks behind words
    cut off, as the tokenizer would do.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core.
        self.path = path
        self.special = [t.content.encode().lower() for t in Tokenizer.from_file(path).get_added_tokens_decoder().values()]
        self.numbers = WordTable(self._number, 700_000, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.new: list[bytes] = []
        self.tokenizer = self.plain = None
        #: Where each word's ids begin among all, and how many there are.
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u2")

    def _load(self) -> None:
        """Load the tokenizer, and a copy that leaves plain words as they are."""
        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = Tokenizer.from_file(self.path)
        self.plain.no_truncation()
        self.plain.no_padding()
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _number(self, word: bytes) -> int:
        self.new.append(word)
        return len(self.numbers)

    def _encode_new(self) -> None:
        if self.new and self.tokenizer is None:
            self._load()
        for at in range(0, len(self.new), CALL):
            self._encode([w.decode() for w in self.new[at : at + CALL]])
        self.new.clear()

    def _encode(self, words: list[str]) -> None:
        plain = np.fromiter((PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        starts, lengths = np.zeros((2, len(words)), np.int64)
        for tokenizer, own in ((self.plain, np.flatnonzero(plain)), (self.tokenizer, np.flatnonzero(~plain))):
            found = tokenizer.encode_batch_fast([words[i] for i in own], add_special_tokens=False)
            lengths[own] = np.fromiter(map(len, found), np.int64, len(own))
            starts[own] = len(self.ids) + np.cumsum(lengths[own]) - lengths[own]
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(e.ids for e in found), "<u2")])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def words(self, text: str) -> list[bytes]:
        raw = text.encode()
        lower = raw.lower()
        # The names of special tokens are matched before letters are put in lower case.
        return raw.split() if any(s in lower for s in self.special) else MARK.sub(rb" \1", lower).split()

    def texts(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, 16 bits each, and END."""
        at = 0
        while at < len(texts):
            held, size = [], 0
            while at < len(texts) and (not held or size < TOGETHER):
                held.append(self.words(texts[at]))
                size += len(texts[at])
                at += 1
            yield from self._together(held)

    def _together(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(self.numbers.of(chain.from_iterable(texts)), np.int64, counts.sum())
        self._encode_new()
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[numbers] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        borders = np.concatenate([[0], ends])[np.cumsum(counts)].tolist()
        end, start = END.to_bytes(2, "little"), 0
        for border in borders:
            yield ids[start:border].tobytes() + end
            start = border


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _tokenized(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, source, part, at (tokens of its source before it in its part), tokens, ids (16 bits each)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), {}
        # Few texts at a time, as their ids are held three times on the way out.
        for batch in (b[i : i + 2000] for b in batches for i in range(0, max(len(b), 1), 2000)):
            rows = []
            for doc, source, ids in zip(batch["doc_id"], batch["source"], _word_ids(path).texts(batch["text"].tolist()), strict=True):
                rows.append((doc, source, part, seen.get(source, 0), len(ids) // 2, ids))
                seen[source] = seen.get(source, 0) + len(ids) // 2
            yield pd.DataFrame(rows, columns=["doc_id", "source", "part", "at", "tokens", "ids"])
        give_back_memory()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("source"))
    return rows.mapInPandas(run, "doc_id long, source string, part int, at long, tokens long, ids binary")


class Mixture:
    """Queues of known lengths, served in proportion to them.

    A queue's token i is due when a share (2i + 1) / 2n of everything is served, so no
    queue is ever more than one token away from its share. Of tokens due at the same
    time, the first queue's comes first. All of it is reckoned in whole numbers, as
    tasks have to agree on the order.
    """

    def __init__(self, lengths: list[int], window: int = LENGTH, remembered: int = 4096):
        self.lengths, self.total, self.window = lengths, sum(lengths), window
        self.given = lru_cache(maxsize=remembered)(self._given)

    def served(self, number: int) -> list[int]:
        """Tokens that each queue has given before window ``number``."""
        return self.given(min(number * self.window, self.total))

    def _given(self, sent: int) -> list[int]:
        """Tokens that each queue has given when ``sent`` are served."""
        counts = [(2 * sent * n + self.total) // (2 * self.total) for n in self.lengths]
        while (short := sent - sum(counts)) != 0:
            step = 1 if short > 0 else -1
            # The deficit decides who gives one token more (or less). With 128 binary places, no two different times look equal.
            due = [(((2 * (c - (step < 0)) + 1) << 128) // n, i) for i, (c, n) in enumerate(zip(counts, self.lengths, strict=True)) if (c < n if step > 0 else c > 0)]
            counts[(min(due) if step > 0 else max(due))[1]] += step
        return counts

    def place(self, queue: int, token: int) -> int:
        """Tokens served before a queue's token."""
        time, own = 2 * token + 1, self.lengths[queue]
        return token + sum(((time * n - (i > queue)) // own + 1) // 2 for i, n in enumerate(self.lengths) if i != queue)


def pieces(path: list[tuple[Mixture, int]], start: int, length: int) -> Iterator[tuple[int, int, int]]:
    """(window, offset there, tokens) for a queue's tokens from ``start`` on.

    ``path`` leads to the queue: a mixture and the number of a queue in it, which the next mixture fills.
    """
    outer, end = path[0][0], start + length

    def window_of(token: int) -> int:
        for mixture, queue in reversed(path):
            token = mixture.place(queue, token)
        return token // outer.window

    number = window_of(start) if length else 0
    while start < end:
        first, last, offset = min(number * outer.window, outer.total), min((number + 1) * outer.window, outer.total), 0
        for mixture, queue in path:
            before, after = mixture.given(first), mixture.given(last)
            offset += sum(after[:queue]) - sum(before[:queue])
            first, last = before[queue], after[queue]
        if last <= start:  # A small queue is not in every window.
            number = window_of(start)
            continue
        take = min(end, last) - start
        yield number, offset + start - first, take
        start += take
        number += 1


def _inner_paths(queues: DataFrame, groups: int) -> DataFrame:
    """id and path of each of ``queues`` (id, hash, n) within the shared queue.

    They are dealt to ``groups`` mixtures, a power of INNER, and these to others until
    one is left. A path has an array for each mixture from the outermost on: the number
    of the queue in it, then the lengths of all its queues.
    """
    dealt = queues.withColumn("group", F.pmod("hash", F.lit(groups)))
    order = Window.partitionBy("group").orderBy("id")
    lengths = F.collect_list("n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    own = dealt.select("id", "group", F.array(F.concat(F.array(F.row_number().over(order).cast("long") - 1), lengths)).alias("path"))
    if groups == 1:
        return own.select("id", "path")
    mixtures = dealt.groupBy("group").agg(F.sum("n").alias("n")).select(F.col("group").alias("id"), F.col("group").alias("hash"), "n")
    outer = _inner_paths(mixtures, groups // INNER).select(F.col("id").alias("group"), F.col("path").alias("outer"))
    return own.join(outer, "group").select("id", F.concat("outer", "path").alias("path"))


def pack(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Cut all documents' tokens into sequences of at most LENGTH, each mixed from the sources like the whole.

    A document is its token ids followed by END. Returns a row for each piece: doc_id,
    start (ids of the document before it), length, ids_crc32, doc_tokens, sequence_id,
    offset (in the sequence, from 0 without gaps) and source. All sequences are full but
    the last. A null text counts as empty, a null source as "". The tokens are written
    once to the shared checkpoint folder.
    """
    path = path or tokenizer_path("word_bpe_49k.json")
    rows = written(_tokenized(documents, path))
    sums = written(rows.groupBy("source", "part").agg(F.sum("tokens").alias("n")))
    totals = sums.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source")
    names = [r["source"] for r in totals.limit(QUEUES).collect()]
    numbers = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)]) if names else F.create_map().cast("map<string,int>")
    queued = totals.withColumn("queue", F.coalesce(numbers[F.col("source")], F.lit(len(names))))
    sizes = {r["queue"]: r for r in queued.groupBy("queue").agg(F.sum("n").alias("n"), F.count("*").alias("sources")).collect()}
    lengths = tuple(sizes[i]["n"] for i in sorted(sizes))
    # Within a source: by part.
    order = Window.partitionBy("source").orderBy("part")
    before = sums.select("source", "part", (F.sum("n").over(order) - F.col("n")).alias("before"), F.coalesce(numbers[F.col("source")], F.lit(len(names))).alias("queue"))
    if len(names) in sizes:
        groups = 1
        while groups * INNER < sizes[len(names)]["sources"]:
            groups *= INNER
        shared = queued.filter(F.col("queue") == len(names)).select(F.col("source").alias("id"), F.xxhash64("source").alias("hash"), "n")
        before = before.join(_inner_paths(shared, groups).withColumnRenamed("id", "source"), "source", "left")
    else:
        before = before.withColumn("path", F.lit(None).cast("array<array<long>>"))
    # The tokens stay where they are, unless there are very many sources.
    placed = join_checked(rows, before, ["source", "part"]).select("doc_id", "source", "queue", "path", (F.col("before") + F.col("at")).alias("first"), "tokens", "ids")

    def cut(batch: pd.DataFrame) -> pd.DataFrame:
        outer, out = _mixture(lengths), []
        for doc, source, queue, inner, first, tokens, ids in batch.itertuples(index=False):
            path = [(outer, queue), *((_inner_mixture(tuple(map(int, level[1:]))), int(level[0])) for level in (() if inner is None else inner))]
            own, start = np.frombuffer(ids, "<u2").astype("<u4"), 0
            for number, offset, take in pieces(path, first, tokens):
                out.append((doc, start, take, zlib.crc32(own[start : start + take].tobytes()), tokens, number, offset, source))
                start += take
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    return map_rows(placed, cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string")


@lru_cache(maxsize=2)
def _mixture(lengths: tuple[int, ...]) -> Mixture:
    return Mixture(list(lengths))


@lru_cache(maxsize=256)
def _inner_mixture(lengths: tuple[int, ...]) -> Mixture:
    return Mixture(list(lengths), remembered=64)
