"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from flightlens.llm import linking, sketch_join
from flightlens.llm.graph import components
from flightlens.llm.jaccard_join import near_duplicates
from flightlens.llm.substring_dedup import remove_repeats
from tests.llm.conftest import prose


def _shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(rows, width=5, percent=75) -> list:
    sets = [_shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc, _) in zip(group, rows, strict=True):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return sorted(((doc, len(s), least.get(g) if s else doc) for g, s, (doc, _) in zip(group, sets, rows, strict=True)), key=str)


def test_components_match_brute_force(documents, rows):
    assert sorted(map(tuple, near_duplicates(documents).collect()), key=str) == _components(rows)


def test_large_group_of_near_copies(spark):
    words = prose(9, 300).split()
    rows = [(i, " ".join(words[:i] + [f"edit{i}"] + words[i + 1 :])) for i in range(120)] + [(500 + i, prose(20 + i, 100)) for i in range(20)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == _components(rows)


def _sketched(documents) -> list:
    found = sketch_join.near_duplicates(documents).collect()
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str)


def test_sketched_components_match_brute_force(documents, rows):
    assert _sketched(documents) == _components(rows, 2, 80)


def test_sketched_group_with_outliers(spark, monkeypatch):
    """Copies with 0 to 29 of 150 words changed: some link with the original, some only with each other, some with none."""
    monkeypatch.setattr(linking, "LONG_LIST", 8)
    words, rows = prose(9, 150, 4_000).split(), []
    for i in range(120):
        own = list(words)
        for k in range(i % 30):
            own[(i // 30 * 31 + k * 5) % 150] = f"edit{i // 2 if k % 2 else i}x{k}"
        rows.append((i, " ".join(own)))
    rows += [(500 + i, prose(20 + i, 100)) for i in range(20)]
    assert _sketched(spark.createDataFrame(rows, "doc_id long, text string")) == _components(rows, 2, 80)


def test_texts_that_share_single_word_pairs_do_not_meet(spark, monkeypatch):
    """Made-up texts of few different words have many word pairs in common; only 0 and 100 are near copies."""
    texts, sketches = [prose(i, 300, 60) for i in range(20)], []
    rows = [*enumerate(texts), (100, "w1 w2 " + texts[0])]

    def keep_sketches(documents, sketched, *others):
        sketches.extend(sketched.select("doc_id", "kept0").collect())
        return linking.join_groups(documents, sketched, *others)

    monkeypatch.setattr(sketch_join, "join_groups", keep_sketches)
    assert _sketched(spark.createDataFrame(rows, "doc_id long, text string")) == _components(rows, 2, 80)
    values = {r.doc_id: set(r.kept0) for r in sketches}
    assert len(values[0] & values[100]) > 10
    shared = [len(values[i] & values[j]) for i in range(20) for j in range(i)]
    assert sum(shared) < len(shared)


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.95])
def test_similar_small_sets_share_enough_adjacent_values(spark, threshold):
    """However the values of a small union are dealt over two sets that are similar but not equal."""
    needed = [r[0] for r in spark.range(13).toDF("size").orderBy("size").select(sketch_join.shared_couples(threshold)).collect()]
    for size in range(2, 13):
        for shared in itertools.product((True, False), repeat=size):
            if threshold * size <= sum(shared) < size:
                assert sum(a and b for a, b in itertools.pairwise(shared)) >= needed[size]


def test_unlike_sets_that_share_rare_values_are_not_paired(spark):
    """1 and 2 have the same marks; 3 differs from both in all 128 bits, though it is in the same lists."""
    rows = [(value, 0, i, 100, 4, i, 3, mark, mark) for value in range(4) for i, mark in ((1, 5), (2, 5), (3, ~5))]
    lists = spark.createDataFrame(rows, "value long, order int, id long, size long, enough int, component long, n long, mark0 long, mark1 long")
    assert [tuple(r) for r in linking._short_pairs(lists, 1, 0.8).collect()] == [(1, 2)]


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(60)}


def _without_repeats(rows, width=50) -> list:
    first = {}
    for doc, text in rows:
        words = text.encode().split()
        for i in range(len(words) - width + 1):
            if doc is not None:
                key = tuple(words[i : i + width])
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in rows:
        words = text.encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if doc is not None and first[tuple(words[i : i + width])] < doc:
                gone.update(range(i, i + width))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_limit", [500, 1])
def test_repeats_match_brute_force(documents, rows, group_limit):
    """With a limit of 1 every shared group is split by longer prefixes; results don't change."""
    found = remove_repeats(documents, group_limit=group_limit).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, b" ".join(r.text.encode().split())) for r in found), key=str) == _without_repeats(rows)


def test_filter_on_counts_cuts_texts_once(documents):
    kept = remove_repeats(documents).filter("n_removed < n_words")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_tables(nothing):
    assert near_duplicates(nothing).count() == 0
    assert sketch_join.near_duplicates(nothing).count() == 0
    assert remove_repeats(nothing).count() == 0
