"""What the corpus jobs return for whole tables, and what each stage of the pipeline keeps. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from flightlens.llm import queries
from tests.llm.conftest import prose
from tests.llm.test_duplicates import _without_repeats

PASSAGE = prose(50, 60)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: copies, near copies, a shared passage, junk lines, personal data and nulls."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    base = prose(40, 200)
    texts = [base, base, base.replace(" w7 ", " changed ", 1), f"{prose(41, 60)}\n{PASSAGE}", f"{PASSAGE} {prose(42, 60)}", None, "", "too short",
             "the same line\nthe same line\n\n" + "#$% <b> & " * 8, prose(43, 30) + " write to jo.doe@example.org or 10.0.0.1", "w1 w2 w3 w4 w5 w6 w7 w8 " * 6]
    texts += [prose(60 + i, 40) + (" you fool" if i % 3 == 0 else "") for i in range(40)]
    rows = [(i, t, ["en", "de"][i % 2] if t and i % 5 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("fool" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, [(i, t or "") for i, t in enumerate(texts)]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_kept_words_and_their_digest(spark, corpus):
    folder, rows = corpus
    found = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in queries.remove_repeated_passages(spark, folder).collect()), key=str)
    assert found == [(d, n, gone, _digest(kept.decode())) for d, n, gone, kept in _without_repeats(rows)]


def test_folds_are_told_from_the_id(spark, corpus):
    folder, rows = corpus
    languages = {r.doc_id: r for r in queries.predict_languages(spark, folder).collect()}
    toxic = {r.doc_id: r for r in queries.predict_toxicity(spark, folder).collect()}
    for doc, text in rows:
        fold = zlib.crc32(str(doc).encode())
        assert languages[doc].held_out == (fold % 4 == 2) and toxic[doc].held_out == (fold % 3 == 1)
        assert (languages[doc].lang_pred == "und") == (not re.search("[^\\W\\d_]", text))
        assert toxic[doc].predicted == (toxic[doc].score >= 0.7)


def test_quality_measures_and_base_rules(spark, corpus):
    folder, rows = corpus
    found = {r.doc_id: r for r in queries.judge_quality(spark, folder).collect()}
    for doc, text in rows:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        measured = (len(words), sum(len(w.decode()) for w in words), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == measured
        assert not (row.kept and failed)


def test_each_stage_does_its_part(spark, corpus):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert kept == {d for d, _ in rows} - {1, 2}
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    assert PASSAGE in cut[3] and PASSAGE not in cut[4] and 1 not in cut and cut[7] == "too short"
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert "example.org" not in masked[9] and "10.0.0.1" not in masked[9] and masked[0] == rows[0][1]
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mask_personal_data):
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_pipeline_packs_what_the_stages_keep(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces["doc_id"]) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
