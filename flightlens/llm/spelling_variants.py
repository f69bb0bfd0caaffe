"""Grouping of spelling variants: words that differ by one letter from a far more common one.

Two words that are one edit apart are found by pivotal grams. All bigrams have one
order, rarest first. A word's prefix are its three rarest bigrams: of any three, two
don't overlap, and these, chosen by dynamic programming to be the rarest such pair, are
its pivots. One edit touches at most one pivot, so the other is in both words; and of two
words, the one whose prefix ends earlier has both pivots within the other's prefix order.
So it is enough to look up pivots among prefixes.

Positions limit the matches further. An edit behind the first pivot leaves everything
up to that pivot as it is, and one before the last pivot everything from there on; one of
the two is always the case. Of the rest of the word, the edit leaves the first or the last
letters alone. All this is part of the key, so that few pairs are left to verify.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import id_and_text, map_rows, written

#: Letters of a word: A to Z, and the Latin letters with accents.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, LEAST, RATIO = 6, 5, 5
#: Edits that two words may be apart, and length of a gram.
EDITS, GRAM = 1, 2
#: Places of one gram that a word can be found under.
PLACES = 8
#: Different words that a task counts before it hands them on.
COUNTED = 200_000


def count_words(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(word, n): runs of at least ``shortest`` letters in all texts, A-Z in lower case; a null text has none."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def lowered() -> pd.DataFrame:
            return pd.DataFrame([(word.encode().lower().decode(), n) for word, n in found.items()], columns=["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(run_of_letters.findall(text))
                if len(found) > COUNTED:
                    yield lowered()
                    found.clear()
        yield lowered()

    return id_and_text(documents).select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def prefix_grams(word: str, counts: dict[str, int]) -> list[tuple[int, str, int]]:
    """(count, gram, place) of the rarest GRAM * EDITS + 1 grams, and of the next few places of the last one.

    Pivots are the first of equal grams. One edit moves a gram's turn among its equals by
    less than PLACES, so a word that repeats a gram thousands of times needs no more.
    """
    grams = sorted((counts.get(word[i : i + GRAM], 0), word[i : i + GRAM], i) for i in range(len(word) - GRAM + 1))
    last = grams[min(GRAM * EDITS, len(grams) - 1)][:2]
    return [g for g in grams if g[:2] <= last][: GRAM * EDITS + PLACES]


def pivots(grams: list[tuple[int, str, int]]) -> list[int]:
    """Places of EDITS + 1 grams that don't overlap and are rarest in total.

    best[k] is the cheapest choice of k grams among those that end before the place reached.
    """
    by_place = sorted((place, count) for count, _, place in grams)
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * (EDITS + 1)]
    for at, (place, count) in enumerate(by_place):
        before = sum(p + GRAM <= place for p, _ in by_place[:at])
        row = list(best[-1])
        for k in range(1, EDITS + 2):
            if (fewer := best[before][k - 1]) is not None:
                taken = (fewer[0] + count, [*fewer[1], place])
                row[k] = min(row[k] or taken, taken)
        best.append(row)
    chosen = best[-1][EDITS + 1]
    return chosen[1] if chosen else [place for place, _ in by_place]


def _ends(rest: int) -> int:
    """Letters at each end of the rest of a word that are part of a key; one edit can't touch both ends."""
    return min(2, rest // 2)


def _side_keys(side: str, kept: str, rest: str, lengths: set[int]) -> Iterator[str]:
    for n in lengths:
        yield f"{side}{n}first {kept} {rest[:n]}"
        yield f"{side}{n}last {kept} {rest[len(rest) - n :]}"


def pivot_keys(word: str, places: list[int]) -> Iterator[str]:
    """Keys to look up: the word up to its first pivot, and from its last pivot on."""
    first, last = min(places) + GRAM, max(places)
    yield from _side_keys("head", word[:first], word[first:], {_ends(len(word) - first)})
    yield from _side_keys("tail", word[last:], word[:last], {_ends(last)})


def prefix_keys(word: str, grams: list[tuple[int, str, int]]) -> Iterator[str]:
    """Keys under which the pivots of a word one edit away may be looked up; its rest may be a letter longer or shorter."""
    for _, _, place in grams:
        behind = place + GRAM
        yield from _side_keys("head", word[:behind], word[behind:], {_ends(max(len(word) - behind + d, 0)) for d in (-1, 0, 1)})
        yield from _side_keys("tail", word[place:], word[:place], {_ends(max(place + d, 0)) for d in (-1, 0, 1)})


def _keys(words: DataFrame, counts: dict[str, int]) -> DataFrame:
    """(word, n, pivot, key): what a word is looked up by, and what others find it under."""

    def keys(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for word, n in batch.itertuples(index=False):
            grams = prefix_grams(word, counts)
            rows += [(word, n, True, key) for key in pivot_keys(word, pivots(grams))]
            rows += [(word, n, False, key) for key in prefix_keys(word, grams)]
        return pd.DataFrame(rows, columns=["word", "n", "pivot", "key"])

    return map_rows(words.select("word", "n"), keys, "word string, n long, pivot boolean, key string").withColumn("key", F.xxhash64("key"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that are exactly one edit apart, in both directions.

    Words have letters of LETTERS only, so there are a few thousand different bigrams; their counts go to every task.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.filter(F.length("word") >= GRAM).select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(GRAM)))).alias("gram"))
    counts = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    keys = written(_keys(words, counts))
    left = keys.filter("pivot").select("key", "word", "n")
    right = keys.filter("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = left.join(right, "key").filter((F.abs(F.length("word") - F.length("near")) <= EDITS) & (F.col("word") != F.col("near")))
    pairs = met.filter(F.levenshtein("word", "near", EDITS) == EDITS).select("word", "n", "near", "near_n")
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct().select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms. Every round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = after.select("word", "root")
        if after.filter("moved").isEmpty():
            return roots


def group_variants(documents: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """Words of all texts with the form that each is most likely a variant of.

    Words have at least ``shortest`` letters and occur ``least`` times. A word's form is
    the most frequent word one edit away (of equals, the first in code-point order), if it
    occurs ``ratio`` times as often; root is where following forms ends, the word itself
    without a form. Returns word, form, root, n, n_near (words one edit away) and form_n.
    Null and empty texts have no words; copies of a text count each time.
    """
    words = written(count_words(documents, shortest).filter(F.col("n") >= least))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("f")
    near = written(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first))
    found = words.join(near, "word", "left")
    known = -F.col("f.less") >= ratio * F.col("n")
    formed = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("f.near")).alias("form"), F.when(known, -F.col("f.less")).alias("form_n")))
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
