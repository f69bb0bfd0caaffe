"""Shared steps over document texts: batches of rows for Python, words, and hashes of word windows.

A word is a longest run of characters other than space and the ASCII controls
tab to carriage return, which is how ``bytes.split`` cuts UTF-8.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import checkpoint_root

#: Entries, and bytes of words, after which a worker's word table starts afresh, so that its memory stays bounded.
WORD_CACHE, WORD_BYTES = 1_000_000, 32 << 20

#: Rows that are handled together in a task.
ROWS = 2000

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)


def give_back_memory() -> None:
    """Hand free memory back to the system, where its C library can: workers outlive their tasks, and others need it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_rows(frame: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``function`` to Arrow batches of rows; no row depends on another batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Results are held several times on their way out, so few rows are handled at a time.
            for start in range(0, max(len(batch), 1), ROWS):
                yield function(batch[start : start + ROWS].reset_index(drop=True))
        give_back_memory()

    return frame.mapInPandas(run, schema)


def id_and_text(documents: DataFrame) -> DataFrame:
    """doc_id and text (null: empty); other columns, whatever their names, are left behind."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def add_from_text(documents: DataFrame, function: Callable[[str], tuple], fields: str) -> DataFrame:
    """All columns of ``documents`` and the fields that ``function`` makes of its text (null: empty).

    Fields replace columns of the same name. ``function`` uses no word table.
    """
    names = [field.split()[0] for field in fields.split(",")]

    @F.pandas_udf(fields)
    def run(texts: pd.Series) -> pd.DataFrame:
        WordTable.use(None)
        give_back_memory()
        return pd.DataFrame([function(t) for t in texts], columns=names)

    made = documents.select(F.struct("*").alias("input"), run(F.coalesce("text", F.lit(""))).alias("made"))
    kept = [F.col("input")[c].alias(c) for c in documents.columns if c not in names]
    return made.select(*kept, "made.*")


def written(frame: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that lost executors don't cost earlier steps."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def likely_in(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be in ``keys``, a frame with that column; a cheap step before the real join.

    A bitmap of the keys' hashes is broadcast: 2^18 words of 64 bits, whatever the
    number of keys. With very many keys it passes most rows, and the join does the work.
    """
    place = F.xxhash64(column).bitwiseAND((1 << 24) - 1)
    word, bit = F.shiftright(place, 6).alias("_word"), F.expr("shiftleft(1L, cast(_place & 63 as int))")
    bitmap = keys.select(place.alias("_place")).select(F.shiftright("_place", 6).alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    placed = frame.withColumn("_place", place).withColumn("_word", word)
    found = placed.join(F.broadcast(bitmap), "_word").filter(F.col("_bits").bitwiseAND(bit) != 0)
    return found.select(*frame.columns)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTable(dict):
    """Maps a word to ``function(word)``, computed at its first use; emptied between texts when full.

    A worker outlives its tasks, so the table that an earlier step has filled is emptied when another comes into use.
    """

    in_use: WordTable | None = None

    def __init__(self, function: Callable[[bytes], object], limit: int = WORD_CACHE, emptied: Callable[[], None] | None = None):
        super().__init__()
        self.function, self.limit, self.emptied, self.size = function, limit, emptied, 0

    def __missing__(self, word: bytes) -> object:
        value = self[word] = self.function(word)
        self.size += len(word)
        return value

    def clear(self) -> None:
        super().clear()
        self.size = 0
        if self.emptied:
            self.emptied()

    @staticmethod
    def use(table: WordTable | None) -> None:
        """Empty the table in use, unless it is this one. Steps without a table say None."""
        if WordTable.in_use is not table:
            if WordTable.in_use is not None:
                WordTable.in_use.clear()
            WordTable.in_use = table

    def _make_room(self) -> None:
        WordTable.use(self)
        if len(self) > self.limit or self.size > WORD_BYTES:
            self.clear()

    def of(self, words: list[bytes]) -> Iterator[object]:
        self._make_room()
        return map(self.__getitem__, words)


#: Hashing a word again is cheap, so this table may be small.
_hashes = WordTable(xxhash.xxh3_64_intdigest, 300_000)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(_hashes.of(words), np.uint64, len(words))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent windows from the hashes of both; order matters."""
    mixed = (left * _MIX_A) ^ (right + (left >> np.uint64(29)))
    mixed *= _MIX_B
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` items, built by doubling; empty if there are fewer items."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    span, level = 1, hashes
    while span * 2 <= width:
        level = _join(level[:-span], level[span:])
        span *= 2
    return level if span == width else _join(level[:count], level[width - span : width - span + count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` adjacent values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    span, level = 1, values
    while span * 2 <= width:
        level = np.minimum(level[:-span], level[span:])
        span *= 2
    return np.minimum(level[:count], level[width - span : width - span + count])


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Boolean for each of ``total`` words: whether a window of ``width`` words from one of ``starts`` holds it."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, total), -1)
    return np.cumsum(edges[:total]) > 0
