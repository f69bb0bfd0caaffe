"""Byte-level byte-pair encoding and decoding that stays fast on very long pre-tokens.

Merges are applied lowest rank first, leftmost first among equals. Waiting pairs
lie in one bucket for each rank, as positions in a linked list of parts. A bitmap
marks the ranks whose bucket isn't empty, and two levels above it mark the filled
words below them, so the next rank takes three find-first-set steps however long
the pre-token is. A pair that a neighbouring merge has changed stays in its bucket
and is skipped when its turn comes.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from flightlens.llm.texts import WordTable, id_and_text, map_rows, tokenizer_path

#: How rank files of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankQueue:
    """Positions by rank; three levels of 64-bit words find the lowest rank that has any."""

    def __init__(self, ranks: int):
        self.words = [0] * (ranks // 64 + 1)
        self.groups = [0] * (ranks // 4096 + 1)
        self.top = 0
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.words[rank >> 6] |= 1 << (rank & 63)
            self.groups[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """Lowest rank and its leftmost position."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.words[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.words[word] &= bits - 1
            if not self.words[word]:
                self.groups[group] &= ~(1 << (word & 63))
                if not self.groups[group]:
                    self.top &= ~(1 << group)
        return rank, position


class BytePairCodec:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.queue = RankQueue(max(self.tokens) + 1)
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces = WordTable(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks, queue = self.ranks, self.queue
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        for i in range(size - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                queue.push(rank, i)
        while queue.top:
            rank, i = queue.pop()
            left, j = parts[i], after[i]
            if left is None or j == size or ranks.get(left + parts[j]) != rank:
                continue
            merged = parts[i] = left + parts[j]
            parts[j] = None
            j = after[i] = after[j]
            if j < size:
                before[j] = i
                if (rank := ranks.get(merged + parts[j])) is not None:
                    queue.push(rank, i)
            k = before[i]
            if k >= 0 and (rank := ranks.get(parts[k] + merged)) is not None:
                queue.push(rank, k)
        return [ranks[p] for p in parts if p is not None]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of special tokens are ordinary text."""
        return np.frombuffer(b"".join(self.pieces.of(self.split.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) for each document; null text counts as empty."""
    path = path or tokenizer_path("byte_bpe_50k.tiktoken")

    def encode(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": batch["doc_id"], "ids": [codec(path).encode(t).astype(np.int32) for t in batch["text"]]})

    return map_rows(id_and_text(documents), encode, "doc_id long, ids array<int>")


def encoding_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Encode each document and decode the ids again, for checks that need no ids.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256. A row for each input row; null text counts as empty.
    """
    path = path or tokenizer_path("byte_bpe_50k.tiktoken")

    def digest(batch: pd.DataFrame) -> pd.DataFrame:
        own, rows = codec(path), []
        for doc, text in batch.itertuples(index=False):
            ids = own.encode(text)
            rows.append((doc, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_rows(id_and_text(documents), digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
