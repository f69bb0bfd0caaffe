"""Toxicity by a weighted grammar over clauses.

A first transducer reads words and writes tags: insult (with a learned weight),
threat, target, negation, reported speech, clause end. Four small ones read the
tags of a clause, each multiplying the weight of an insult by what it has seen so
far, so that "you are an idiot" counts for more than "idiot", and "he is not an
idiot" or "they called him an idiot" for less. A threat with a target weighs what the
labelled texts say that such a clause weighs, plain, negated or reported; one that
they don't show to be toxic weighs nothing. A document's score comes from its
strongest clauses, so that length alone makes no text toxic.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import WordTable, id_and_text, map_rows

#: Bounds of what is learned: texts sampled, stems considered, and distinct texts that a stem must occur in.
SAMPLE_TEXTS = 20_000
MAX_STEMS = 50_000
MIN_SUPPORT = 5
#: Share of the toxic texts that a stem must occur in, too.
MIN_SHARE = 0.01
MIN_LOG_ODDS = 4.0
SHORTEST, LONGEST = 3, 12

#: Words with a fixed role, in English, German, French and Spanish.
THREATS = "kill hurt destroy punish töt umbring verletz tuer frapp matar golpe".split()  # beginnings of words
TARGETS = "you your yourself he she they him her them du dich dir ihr euch tu toi vous tú te ustedes".split()
NEGATIONS = "not never no nobody isn't aren't wasn't don't won't can't cannot nicht nie kein keine ne pas jamais nunca jamás".split()
REPORTS = "said says called wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

#: Clauses that count, the strongest of a text.
CLAUSES = 3
#: Factors on a clause's weight: with a target, after a negation (for as many words), in reported speech.
TARGETED, NEGATED, REPORTED, REACH = 1.5, 0.25, 0.5, 3

_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Tag(NamedTuple):
    weight: float = 0.0  # of an insult; a threat only counts with a target
    threat: bool = False
    target: bool = False
    negation: bool = False
    report: bool = False
    end: bool = False


def _sample(labelled: DataFrame) -> DataFrame:
    """At most about SAMPLE_TEXTS distinct texts with labels, chosen by a hash of the text."""
    texts = labelled.filter("text is not null and toxic is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    total = labelled.count()
    return texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE_TEXTS / max(total, 1)))


def learn_threats(labelled: DataFrame) -> dict[str, float]:
    """Weights of clauses with a threat and a target, from rows of (text, toxic): plain, negated and reported ones.

    A kind of clause that is in fewer than MIN_SUPPORT toxic texts, or whose log odds
    are below 1, is left out. Learned from the same texts as the stems.
    """

    def kinds(batch: pd.DataFrame) -> pd.DataFrame:
        table = _table(())
        rows = [(toxic, kind) for text, toxic in batch.itertuples(index=False)
                for kind in {"", *(k for clause in clauses(list(table.of(text.encode().split()))) for k in threat_kinds(clause))}]
        return pd.DataFrame(rows, columns=["toxic", "kind"])

    counted = map_rows(_sample(labelled).select("text", F.col("toxic").cast("int").alias("toxic")), kinds, "toxic int, kind string")
    found = {r["kind"]: (r["toxic"], r["n"] - r["toxic"]) for r in counted.groupBy("kind").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    toxic, clean = found.pop("", (0, 0))
    odds = {k: math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)) for k, (t, c) in found.items() if t >= MIN_SUPPORT}
    return {k: v for k, v in odds.items() if v >= 1}


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Beginnings of words that mark toxic texts, with weights, from rows of (text, toxic).

    Learned from at most about SAMPLE_TEXTS distinct texts. A stem's weight is its log
    odds. Rows with a null text or label are skipped.
    """
    chosen = _sample(labelled)
    words = chosen.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    toxic, clean = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    counts = words.filter(F.length("word") >= SHORTEST).groupBy("word").agg(toxic, clean)
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    stems = counts.select("toxic", "clean", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
    sizes = chosen.agg(toxic, clean).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (sizes["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (sizes["clean"] + 1))
    # A small sample can't show high odds; the bar is then what a stem without a clean text reaches.
    bar = min(MIN_LOG_ODDS, math.log((MIN_SUPPORT + 0.5) / (sizes["toxic"] + 1)) - math.log(0.5 / (sizes["clean"] + 1)))
    found = stems.groupBy("stem").agg(toxic, F.sum("clean").alias("clean")).withColumn("odds", odds).filter((F.col("odds") >= bar) & (F.col("toxic") >= max(MIN_SUPPORT, MIN_SHARE * sizes["toxic"])))
    rows = {r["stem"]: (r["toxic"], r["odds"]) for r in found.orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).collect()}
    longer: dict[str, list[str]] = {}
    for stem in rows:
        longer.setdefault(stem[:-1], []).append(stem)
    out: dict[str, float] = {}
    for stem in sorted(rows, key=lambda s: (len(s), s)):
        if any(stem[:n] in out or stem[:n] in rows for n in range(SHORTEST, len(stem))):
            continue
        # The longest form that nearly all occurrences share says most precisely what was learned.
        while best := max(longer.get(stem, []), key=lambda s: rows[s][0], default=None):
            if rows[best][0] < 0.9 * rows[stem][0]:
                break
            stem = best
        out[stem] = float(rows[stem][1])
    return out


def word_tag(word: bytes, stems: dict[str, float]) -> Tag | None:
    """What the lexical transducer writes for a word; None for most."""
    text = word.decode().lower()
    parts = _LETTERS.findall(text)
    weight = max((stems.get(p[:n], 0.0) for p in parts for n in range(SHORTEST, min(len(p), LONGEST) + 1)), default=0.0)
    threat = any(p.startswith(t) for p in parts for t in THREATS)
    roles = [threat, *(any(p in known for p in parts) for known in (TARGETS, NEGATIONS, REPORTS))]
    tag = Tag(weight / 4, *roles, text[-1] in ".!?;:")
    return tag if any(tag) else None


def _read(tags: list[Tag | None]) -> Iterator[tuple[Tag, bool, bool]]:
    """Each tagged word of a clause with what came before it: a negation within reach, and reported speech."""
    negated, reported = 0, False
    for tag in tags:
        negated -= negated > 0
        if tag is None:
            continue
        if tag.negation:
            negated = REACH + 1
        reported |= tag.report
        yield tag, negated > 0, reported


def threat_kinds(tags: list[Tag | None]) -> set[str]:
    """Kinds of threats in a clause that has a target."""
    if not any(t.target for t in tags if t):
        return set()
    return {"negated" if negated else "reported" if reported else "plain" for tag, negated, reported in _read(tags) if tag.threat}


def clause_score(tags: list[Tag | None], threats: dict[str, float]) -> float:
    """Weight of one clause: each insult, changed by target, negation and report, and its heaviest kind of threat."""
    target = any(t.target for t in tags if t)
    insults = sum(t.weight * (TARGETED if target else 1) * (NEGATED if negated else 1) * (REPORTED if reported else 1) for t, negated, reported in _read(tags))
    return insults + max((threats.get(kind, 0.0) / 4 for kind in threat_kinds(tags)), default=0.0)


def clauses(tags: list[Tag | None]) -> Iterator[list[Tag | None]]:
    """Clauses that hold an insult or a threat."""
    start = 0
    for hit in (i for i, t in enumerate(tags) if t and (t.weight or t.threat)):
        if hit < start:
            continue
        first = hit
        while first > start and not (tags[first - 1] and tags[first - 1].end):
            first -= 1
        last = hit
        while last < len(tags) - 1 and not (tags[last] and tags[last].end):
            last += 1
        yield tags[first : last + 1]
        start = last + 1


def text_score(words: list[bytes], table: WordTable, threats: dict[str, float]) -> float:
    """Score from 0 (no clause matches) towards 1."""
    return 1 - math.exp(-sum(heapq.nlargest(CLAUSES, (clause_score(c, threats) for c in clauses(list(table.of(words)))))))


@lru_cache(maxsize=2)
def _table(stems: tuple[tuple[str, float], ...]) -> WordTable:
    known = dict(stems)
    return WordTable(lambda word: word_tag(word, known))


def score_toxicity(documents: DataFrame, stems: dict[str, float], threats: dict[str, float] | None = None, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) for every document's whole text.

    A row for each input row. Null and empty texts, and those without a match, score 0.
    """
    learned = tuple(sorted(stems.items()))

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        table = _table(learned)
        scores = pd.Series([text_score(t.encode().split(), table, threats or {}) for t in batch["text"]], dtype=float)
        return pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype("int32")})

    return map_rows(id_and_text(documents), run, "doc_id long, score double, predicted int")
