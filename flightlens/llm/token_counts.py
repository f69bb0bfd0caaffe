"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-pair vocabulary cuts a pre-token into tokens; the last token of every
prefix is determined by what came before it. The transducer keeps, for every
place where a token may still be open, the trie node reached and the token
before it. Reading a symbol moves to another such state and emits by how many
tokens the prefix's count changes (which can be none or negative, as symbols
merge). States and transitions are compiled when first met, then reused for
every later word, and discarded when there are more than ``STATE_LIMIT``.

A text is cut into chunks. What a chunk does to the count is a small map: the
piece before its first white space, the tokens between, and the piece after its
last white space. Maps compose associatively, so any grouping of the chunks
gives the whole text's count.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame

from flightlens.llm.texts import WordTable, id_and_text, map_rows, tokenizer_path

STATE_LIMIT = 400_000
CHUNK_BYTES = 1 << 20
_SPACE = b" \t\n\r\x0b\x0c"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordTransducer:
    """Deterministic transducer of a byte-pair vocabulary whose words end in a marked symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        vocabulary = model["vocab"]
        characters = _byte_characters()
        #: Token ids of single bytes: inside a word, then at its end.
        self.alphabet = [vocabulary[c] for c in characters] + [vocabulary[c + suffix] for c in characters]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols: dict[int, tuple[int, ...]] = {}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        of_character = {c: i for c, i in zip(characters, self.alphabet, strict=False)}
        for token, number in vocabulary.items():
            if token in self.special:
                continue
            ended = bool(suffix) and token.endswith(suffix) and token != suffix
            body = token[: -len(suffix)] if ended else token
            path_ids = [of_character[c] for c in body]
            if ended:
                path_ids[-1] = vocabulary[body[-1] + suffix]
            self.symbols[number] = tuple(path_ids)
            node = 0
            for symbol in path_ids:
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.token_at.append(-1)
            self.token_at[node] = number
        self.spine_memo: dict[int, tuple | None] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, int] = {}

    def spines(self, token: int) -> tuple[list[tuple[int, float]], list[tuple[int, float]]] | None:
        """Tokens that hold the first and the last symbol of ``token`` while it is built, largest first.

        Each comes with the rank of the merge that uses it up. None: merging the
        token's symbols gives something else, so it never occurs.
        """
        if token not in self.spine_memo:
            parts, made = list(self.symbols[token]), {}
            while len(parts) > 1:
                found = [(self.merges[p][0], i) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in self.merges]
                if not found:
                    break
                rank, i = min(found)
                whole = self.merges[parts[i], parts[i + 1]][1]
                made[whole] = parts[i], parts[i + 1], rank
                parts[i : i + 2] = [whole]
            sides = []
            for side in (0, 1):
                spine: list[tuple[int, float]] = [(token, float("inf"))]
                while spine[-1][0] in made:
                    split = made[spine[-1][0]]
                    spine.append((split[side], split[2]))
                sides.append(spine)
            self.spine_memo[token] = (sides[0], sides[1]) if parts == [token] else None
        return self.spine_memo[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether no merge joins ``before`` (-1: the start of a word) and ``token`` across their border.

        Merges happen in order of rank, from left to right for equal ranks, so a
        crossing merge wins if both its parts are still there at its rank.
        """
        right = self.spines(token)
        if right is None or before < 0:
            return right is not None
        for x, x_until in self.spines(before)[1]:
            for y, y_until in right[0]:
                merge = self.merges.get((x, y))
                if merge and merge[0] < x_until and merge[0] <= y_until:
                    return False
        return True

    def compile_move(self, key: int) -> int:
        """Next state and change of the token count, packed, for a state and symbol packed in ``key``."""
        symbol = self.alphabet[key & 511]
        still_open, last, count = [], -1, 0
        for node, before, base in self.states[key >> 9]:
            child = self.children[node].get(symbol)
            if child is None:
                continue
            token = self.token_at[child]
            if last < 0 and token >= 0 and self.fits(before, token):
                last, count = token, base + 1
            if self.children[child]:
                still_open.append((child, before, base))
        after = tuple((node, before, base - count) for node, before, base in still_open) + ((0, last, 0),)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        move = self.moves[key] = number << 9 | (count + 256)
        return move

    def run(self, piece: bytes) -> int:
        """Token count of a pre-token: the sum of what its transitions emit."""
        state, total, moves = 0, 0, self.moves
        for symbol in piece[:-1]:
            key = state | symbol
            move = moves[key] if key in moves else self.compile_move(key)
            total += (move & 511) - 256
            state = move & -512
        key = state | 256 | piece[-1]
        return total + ((moves.get(key) or self.compile_move(key)) & 511) - 256

    def tokens(self, piece: bytes) -> list[int]:
        """Token ids of a pre-token, read back from the last token of each prefix."""
        state, lasts = 0, []
        for symbol in [*piece[:-1], 256 | piece[-1]]:
            state = (self.moves.get(state | symbol) or self.compile_move(state | symbol)) & -512
            lasts.append(self.states[state >> 9][-1][1])
        found, at = [], len(lasts)
        while at:
            found.append(lasts[at - 1])
            at -= len(self.symbols[lasts[at - 1]])
        return found[::-1]

    def pieces(self, word: bytes) -> Iterable[bytes | int]:
        """Pre-tokens of a word without ASCII white space; special tokens come as their ids."""
        text = word.decode()
        if text.isascii() and text.isalpha():
            yield text.lower().encode()
            return
        parts = self.special_pattern.split(text) if "<|" in text else [text]
        for part in parts:
            if part in self.special:
                yield self.special[part]
                continue
            if part.isascii():
                part = part.lower()
            else:
                part = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            for piece in self.split_pattern.findall(part):
                yield piece.encode()

    def of_word(self, word: bytes, function: Callable[[bytes], object], special: Callable[[int], object]) -> list:
        """``function`` of each pre-token of a word, ``special`` of each special token's id."""
        if len(self.states) > STATE_LIMIT:
            self._restart()
        return [special(p) if isinstance(p, int) else function(p) for p in self.pieces(word)]

    def count(self, word: bytes) -> int:
        return sum(self.of_word(word, self.run, lambda _: 1))

    def ids(self, word: bytes) -> list[int]:
        return [i for part in self.of_word(word, self.tokens, lambda i: [i]) for i in part]


class ChunkMap(NamedTuple):
    """What a chunk of text does to a token count: open pieces at both ends, and the tokens between."""

    head: bytes
    tokens: int
    tail: bytes | None  # None: the chunk has no white space, and head is all of it


@lru_cache(maxsize=4)
def transducer(path: str) -> WordTransducer:
    return WordTransducer(path)


@lru_cache(maxsize=4)
def word_counts(path: str) -> WordTable:
    return WordTable(transducer(path).count)


def chunk_map(chunk: bytes, counts: WordTable) -> ChunkMap:
    words = chunk.split()
    if not words:
        return ChunkMap(b"", 0, b"" if chunk else None)
    head = b"" if chunk[0] in _SPACE else words.pop(0)
    if len(head) == len(chunk):
        return ChunkMap(head, 0, None)
    tail = words.pop() if words and chunk[-1] not in _SPACE else b""
    return ChunkMap(head, sum(counts.of(words)), tail)


def compose(left: ChunkMap, right: ChunkMap, counts: WordTable) -> ChunkMap:
    """Map of two adjacent chunks; associative."""
    if left.tail is None:
        return ChunkMap(left.head + right.head, right.tokens, right.tail)
    joint = left.tail + right.head
    if right.tail is None:
        return ChunkMap(left.head, left.tokens, joint)
    return ChunkMap(left.head, left.tokens + (counts[joint] if joint else 0) + right.tokens, right.tail)


def text_tokens(text: bytes, counts: WordTable, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Token count of a whole text from the maps of its chunks."""
    maps = (chunk_map(text[i : i + chunk_bytes], counts) for i in range(0, len(text), chunk_bytes))
    whole = reduce(lambda a, b: compose(a, b, counts), maps, ChunkMap(b"", 0, None))
    return whole.tokens + sum(counts[end] for end in (whole.head, whole.tail) if end)


def count_tokens(documents: DataFrame, limit: int = 2048, path: str | None = None) -> DataFrame:
    """Tokens of every document by a word-level byte-pair tokenizer file.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``limit``),
    a row for each input row. Null and empty texts have no tokens; special-token
    strings in a text count as one token each. ``path`` must be readable on every worker.
    """
    path = path or tokenizer_path("word_bpe_49k.json")

    def measure(batch: pd.DataFrame) -> pd.DataFrame:
        counts = word_counts(path)
        raw = [t.encode() for t in batch["text"]]
        tokens = pd.Series([text_tokens(t, counts) for t in raw], dtype="int64")
        return pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": pd.Series(map(len, raw), dtype="int64"), "n_tokens": tokens, "over_limit": tokens > limit})

    return map_rows(id_and_text(documents), measure, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
