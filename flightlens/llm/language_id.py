"""Language identification by compression.

For each language, a sample of its texts becomes a raw-content dictionary. A text
is compressed with every dictionary; the language whose dictionary leaves the
fewest bytes explains it best. Long texts are compressed in blocks, as a text soon
becomes its own best dictionary. Where two languages do about equally well, the
text is rejected.
"""

from __future__ import annotations

import re
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import add_from_text

UNKNOWN = "und"
#: Texts sampled for each language, and the bytes of them that its dictionary keeps.
SAMPLE_TEXTS = 200
DICTIONARY_BYTES = 200 * 1024
BLOCK_BYTES = 4096
#: Share of bytes by which the best language must beat the next.
MIN_MARGIN = 0.003
#: Compression levels: short texts need the closer search, and it is cheap for them.
SHORT_BYTES, SHORT_LEVEL, LEVEL = 512, 12, 3

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text's words in lower case, without digits and marks, which tell nothing about the language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_dictionaries(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """A dictionary for each language from rows of (text, lang); rows with a null or empty text or lang are skipped.

    Texts are sampled by a hash of their content, in proportion to how many a
    language has: about ``sample_texts`` of each, all of them where there are fewer.
    Texts that begin alike, as far as a dictionary could hold them, count as one.
    Each gives an equal share of the dictionary. This bounded sample is all that
    the driver holds. The language with the most texts comes first and wins ties.
    """
    # Twice a text's share of characters leaves enough after marks are gone.
    start = F.substring("text", 1, 2 * DICTIONARY_BYTES // sample_texts).alias("text")
    rows = labelled.filter("lang is not null and length(text) > 0").select("lang", start)
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_texts / n)])
    position = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = rows.filter(position < shares[F.col("lang")]).distinct()
    texts: dict[str, list[bytes]] = {}
    for lang, text in sorted(map(tuple, sample.collect())):
        texts.setdefault(lang, []).append(letters(text))
    out = {}
    for lang in sorted(texts, key=lambda name: (-counts[name], name)):
        share = max(DICTIONARY_BYTES // len(texts[lang]), 256)
        out[lang] = b" ".join(t[:share] for t in texts[lang])[:DICTIONARY_BYTES]
    return out


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=level)
        out.append((lang, zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)))
    return out


def classify(text: str, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """Best language, its score from 0 to 1, and its margin over the next as a share of the bytes."""
    if not dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    raw = letters(text)
    blocks = [raw[i : i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
    compressors = _compressors(dictionaries, SHORT_LEVEL if len(raw) <= SHORT_BYTES else LEVEL)
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), i) for i, (_, c) in enumerate(compressors))
    lang = dictionaries[sizes[0][1]][0]
    if len(sizes) == 1:
        return lang, 1.0, 1.0
    best, second = sizes[0][0], sizes[1][0]
    margin = (second - best) / second
    return lang, 0.5 + 0.5 * min(1.0, margin / 0.1), margin


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Language of every document from its whole text.

    Adds lang_pred, score (0 to 1) and rejected (no language, or a margin below
    ``min_margin``) to the columns of ``documents``. Null texts and those without a
    letter are ``und`` with score 0. Ties go to the dictionary that comes first.
    """
    learned = tuple(dictionaries.items())

    def judge(text: str) -> tuple[str, float, bool]:
        lang, score, margin = classify(text, learned)
        return lang, score, lang == UNKNOWN or margin < min_margin

    return add_from_text(documents, judge, "lang_pred string, score double, rejected boolean")
