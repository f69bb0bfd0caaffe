"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from flightlens.llm.spelling_variants import count_words, group_variants, near_words


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def _variants(words: dict[str, int]) -> list:
    near = {w: [v for v in words if _one_edit_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best
    out = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(out, key=str)


def test_near_words_match_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(700)}
    # Words that repeat a gram many times, and what one edit makes of them.
    for word in ("a" * 40, "ab" * 20, "aab" * 13, "b" + "a" * 39):
        words |= {word[:i] + letter + word[i + cut :] for i in range(len(word) + 1) for letter in ("", "a", "b") for cut in (0, 1)}
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    assert sorted((r.word, r.near) for r in near_words(table).collect()) == sorted((a, b) for a in words for b in words if _one_edit_apart(a, b))


def test_variants_of_all_texts(spark, documents):
    chain = {"grossen": 5, "grossem": 30, "grossam": 200, "grassam": 1100, "façades": 40, "facades": 8, "façade": 6, "vendredi": 4}
    texts = [(" ".join([w.upper() if i % 2 else w] * n), i) for i, (w, n) in enumerate(chain.items())]
    extra = spark.createDataFrame([(1000 + i, t.replace(" ", ",\n")) for t, i in texts], "doc_id long, text string")
    both = documents.select("doc_id", "text").unionByName(extra)
    counts: Counter = Counter()
    for (text,) in both.select("text").collect():
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(w for w in (run.encode().lower().decode() for run in runs) if len(w) >= 6)
    expected = _variants({w: n for w, n in counts.items() if n >= 5})
    assert sorted(map(tuple, group_variants(both).collect()), key=str) == expected
    assert ("grossen", "grossem", "grassam", 5, 1, 30) in expected


def test_empty_table(nothing):
    assert count_words(nothing).count() == group_variants(nothing).count() == 0
