"""Token counts, byte-pair codes and packing against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from flightlens.llm import byte_bpe, packing, token_counts
from flightlens.llm.texts import tokenizer_path

WORDS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ids(text: str) -> list[int]:
    return WORDS.encode(text, add_special_tokens=False).ids


def _noise(letters: str, size: int, count: int) -> list[str]:
    draw = random.Random(size)
    return ["".join(draw.choice(letters) for _ in range(size)) for _ in range(count)]


def test_counts_match_the_library(documents, rows):
    found = sorted(map(tuple, token_counts.count_tokens(documents).collect()), key=str)
    assert found == sorted(((d, len(t.encode()), len(_ids(t)), len(_ids(t)) > 2048) for d, t in rows), key=str)


def test_chunks_compose_to_the_whole():
    counts = token_counts.word_counts(tokenizer_path("word_bpe_49k.json"))
    for text in ["", " ", "ab", " a  bc ", *_noise("theinor' É😀-1<|>\n", 60, 300)]:
        assert {token_counts.text_tokens(text.encode(), counts, size) for size in (1, 3, 17, 1000)} == {len(_ids(text))}


def test_codec_matches_the_library(documents, rows):
    codec = byte_bpe.codec(tokenizer_path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text in ["a" * 3000, "the" * 2000, *_noise("aab", 70, 200), *_noise("theinor' É😀-1<|>\n", 60, 300)]:
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.encoding_digests(documents).collect()}
    def digest(raw: bytes) -> str:
        return hashlib.sha256(raw).hexdigest()

    expected = [(d, np.array(library.encode_ordinary(t), "<u4"), t) for d, t in rows]
    assert found == {(d, len(i), digest(i.tobytes()), digest(t.encode())) for d, i, t in expected}


def test_every_token_is_packed_once(documents, rows, nothing):
    pieces = packing.pack(documents).toPandas()
    texts = {}
    for doc, text in rows:
        texts.setdefault(doc, set()).add(tuple([*_ids(text), packing.END]))
    for piece in pieces[pieces.doc_id.notna()].itertuples():
        options = [np.array(ids[piece.start : piece.start + piece.length], "<u4") for ids in texts[piece.doc_id] if len(ids) == piece.doc_tokens]
        assert piece.ids_crc32 in {zlib.crc32(o.tobytes()) for o in options}
    assert pieces.length.sum() == sum(len(_ids(t)) + 1 for _, t in rows)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = (ordered.offset + ordered.length).groupby(ordered.sequence_id)
    assert (ends.shift(fill_value=0) == ordered.offset).all()
    assert sorted(ends.max())[1:] == [packing.LENGTH] * (len(ends) - 1)
    assert packing.pack(nothing).count() == 0


def test_windows_keep_the_mixture():
    mixture = packing.Mixture([90_000, 9_000, 1_000, 7, 1])
    before = [0] * 5
    for number in range(1, mixture.total // packing.LENGTH + 2):
        served = mixture.served(number)
        assert sum(served) == min(number * packing.LENGTH, mixture.total)
        assert all(b <= s for b, s in zip(before, served, strict=True))
        assert all(abs(s - sum(served) * n / mixture.total) <= 2 for s, n in zip(served, mixture.lengths, strict=True))
        before = served


@pytest.mark.parametrize(("queues", "inner"), [(packing.QUEUES, packing.INNER), (3, 4)])
def test_every_source_is_in_every_window(spark, monkeypatch, queues, inner):
    monkeypatch.setattr(packing, "QUEUES", queues)
    monkeypatch.setattr(packing, "INNER", inner)
    texts = [(i, "the " * (60 + i % 7 * 10), f"source {i % 300}") for i in range(900)]
    pieces = packing.pack(spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(3)).toPandas()
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert held.shape[1] == 300 and held.to_numpy().sum() == sum(len(_ids(t)) + 1 for _, t, _ in texts)
    assert (held.sum(axis=1)[:-1] == packing.LENGTH).all() and len(held) > 10
    due = np.outer(held.sum(axis=1).cumsum(), held.sum() / held.to_numpy().sum())
    assert np.abs(held.cumsum().to_numpy() - due).max() < 6
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = (ordered.offset + ordered.length).groupby(ordered.sequence_id)
    assert (ends.shift(fill_value=0) == ordered.offset).all()
    ordered = pieces.sort_values(["doc_id", "start"])
    ends = (ordered.start + ordered.length).groupby(ordered.doc_id)
    assert (ends.shift(fill_value=0) == ordered.start).all() and (ends.max() == ordered.groupby("doc_id").doc_tokens.max()).all()
