"""Languages, fingerprints, quality rules, personal data and toxicity. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

import corpus_pipeline
from flightlens.llm import fingerprints, language_id, pii, quality_rules, toxicity

SAMPLES = {
    "en": "the weather in the north was cold and the people of the town went home before the night came with more snow",
    "de": "das wetter im norden war kalt und die leute aus der stadt gingen nach hause bevor die nacht mit mehr schnee kam",
    "fr": "le temps dans le nord était froid et les gens de la ville sont rentrés avant que la nuit apporte plus de neige",
}


def _labelled(spark):
    rows = [(" ".join(np.random.default_rng(i).permutation(text.split())), lang) for lang, text in SAMPLES.items() for i in range(40)]
    return spark.createDataFrame([*rows, (None, "en"), ("x y", None)], "text string, lang string")


def test_languages(spark, documents, nothing):
    learned = language_id.learn_dictionaries(_labelled(spark))
    tests = [(1, "the night in the town was cold", "en"), (2, "DIE NACHT IM NORDEN!! WAR KALT", "de"), (3, "les gens de la ville dans la nuit", "fr"), (4, "123 ... !", "und"), (5, None, "und")]
    found = language_id.identify_languages(spark.createDataFrame(tests, "doc_id long, text string, expected string"), learned)
    assert all(r.lang_pred == r.expected and r.rejected == (r.expected == "und") and 0 <= r.score <= 1 for r in found.collect())
    assert language_id.identify_languages(documents, learned).count() == documents.count()
    assert language_id.learn_dictionaries(nothing) == {}


def test_copies_do_not_thin_out_the_sample(spark):
    own = spark.range(400).selectExpr("concat('text number ', id) as text", "'en' as lang")
    copies = spark.range(200_000).selectExpr("'the same again' as text", "'en' as lang")
    alone = language_id.learn_dictionaries(own)["en"]
    assert len(alone) > 1000
    learned = language_id.learn_dictionaries(own.union(copies))["en"]
    assert len(learned) > 0.9 * len(alone)


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "one word", None), (2, "日本", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_fingerprints_add_up():
    lines = ["one two three", "four five six", "seven"]
    whole = fingerprints.fingerprint("\n".join(lines))
    assert np.array_equal(whole, fingerprints.fingerprint("\n".join(reversed(lines))))
    assert np.array_equal(whole, sum(map(fingerprints.fingerprint, lines)).astype(np.uint32))
    assert not np.array_equal(whole, fingerprints.fingerprint("\n".join(lines[:2])))
    assert fingerprints.likeness(whole, whole) == 1


def test_likeness_of_texts_that_repeat_a_piece():
    long, longer = (fingerprints.fingerprint("again\n" * times) for times in (60_000, 65_536))
    assert fingerprints.likeness(long, longer) > 0.9


@pytest.mark.parametrize("rows_in_bucket", [2_000, 2])
def test_edits_use_the_next_document(documents, rows, nothing, monkeypatch, rows_in_bucket):
    monkeypatch.setattr(fingerprints, "ROWS_IN_BUCKET", rows_in_bucket)
    unique = documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = sorted(((r.doc_id, r.text or "") for r in unique.collect()), reverse=True)
    expected = {}
    for (doc, text), (_, after) in zip(texts, [*texts[1:], texts[0]], strict=True):
        cut = len(text) // 3
        expected[doc] = hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    kept = documents.sparkSession.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: r.edited_sha256 for r in fingerprints.compare_edits(kept).collect()} == expected
    assert fingerprints.compare_edits(documents).count() == len(rows)
    assert fingerprints.compare_edits(nothing).count() == 0


def test_quality_ledger(spark, documents, rows):
    ledger = quality_rules.measure(documents)
    found = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in ledger.collect()), key=str)
    expected = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)} if len(set(windows)) < 1000 else {}
        repeated = {i + k for i, w in enumerate(windows) if counts.get(w, 1) > 1 for k in range(8)}
        expected.append((doc, len(words), sum(map(len, words)), len(repeated)))
    assert found == sorted(expected, key=str)
    judged = quality_rules.apply_policy(ledger).collect()
    for row in quality_rules.ablation(ledger).collect():
        bit = 1 << list(quality_rules.RULES).index(row["rule"])
        assert row.n_failing == sum(bool(r.failures & bit) for r in judged)
        assert row.n_only == sum(r.failures == bit for r in judged)


def test_personal_data(spark):
    # Invented addresses and numbers.
    tests = ["write to jo@mail.example.org now", "jo (at) mail [dot] example dot org", "from 10.1.2.3 or 300.1.1.1", "4111 1111 1111 1111", "+44 (20) 5550 1234", "at noon dot", "jо@example.org", None]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert spans == {0: "email:9:28", 1: "email:0:34", 2: "ip:5:13", 3: "card:0:19", 4: "phone:0:18", 5: "", 6: "email:0:14", 7: ""}
    assert pii.mask(tests[1]) == "[EMAIL]" and pii.mask("a " + tests[3] + " b") == "a [CARD] b"


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        # Invented addresses and numbers; the first two have a Cyrillic o, the third a zero-width space.
        ("j\u043ehn.doe@example.org", "email"),
        ("john.doe@mail.example.\u043erg", "email"),
        ("jo\u200bhn.doe@example.org", "email"),
        ("+44 20 5550 12 three four", "phone"),
    ],
)
def test_a_plain_part_does_not_hide_the_whole(text, kind):
    plain = pii.plain_spans(text)
    assert [s.kind for s in plain] == [kind] and plain[0].end - plain[0].start < len(text)
    assert pii.disguised_spans(text, plain) == [(kind, 0, len(text))]
    assert pii.mask(f"to {text}, now") == f"to [{kind.upper()}], now"


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        # Invented addresses and numbers.
        ("jo at mail (dot) org", "email"),
        ("jo at mail.example [punkt] org", "email"),
        ("4111 1111 one 111 1111", "card"),
        ("4111 1111 1111 111 eins", "card"),
        ("vier eins eins eins 1111 1111 1111", "card"),
        ("+33 1 55 50 un deux trois quatre", "phone"),
        ("+34 555 uno dos tres cuatro cinco seis", "phone"),
        ("10.0.zero.one", "ip"),
    ],
)
def test_mixed_disguises(text, kind):
    assert (kind, 0, len(text)) in pii.disguised_spans(text, pii.plain_spans(text))
    assert pii.mask(f"see {text}, now") == f"see [{kind.upper()}], now"


def test_a_word_after_a_number_does_not_hide_it():
    # An invented card number.
    assert pii.disguised_spans("four one one one 1111 1111 1111 two times", []) == [("card", 0, 31)]
    assert pii.disguised_spans("we met at noon, one of 3 or ſix, ſeven", []) == []


def test_toxicity_reads_clauses(spark, nothing):
    rows = [(f"what a plain word number {i} here", 0) for i in range(60)] + [(f"what a fool number {i} here", 1) for i in range(30)]
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert list(stems) == ["fool"]
    texts = ["you are a fool", "a fool", "he is not a fool", "nothing here. all fine", "", None]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"fool": 8.0})
    scores = [r.score for r in sorted(found.collect())]
    assert scores[0] > scores[1] > scores[2] > scores[3] == scores[4] == scores[5] == 0
    assert toxicity.learn_stems(nothing.selectExpr("text", "1 as toxic")) == toxicity.learn_threats(nothing.selectExpr("text", "1 as toxic")) == {}


def test_threats_weigh_what_the_labels_say(spark):
    harmless = ["The late frost will kill your tomato plants.", "Exercise won't hurt you", "Two litres of water will not hurt you. " * 40]
    labelled = [(f"{text} {i}", 0) for i in range(20) for text in harmless]
    threat = [(f"I am killing you {i}", 1) for i in range(20)]
    texts = spark.createDataFrame(list(enumerate([*harmless, "We are killing them"])), "doc_id long, text string")

    def scores(rows) -> list:
        learned = toxicity.learn_threats(spark.createDataFrame(rows, "text string, toxic int"))
        return [r.score for r in toxicity.score_toxicity(texts, {}, learned).orderBy("doc_id").collect()]

    assert scores([*labelled, ("I will destroy you", 1)]) == [0, 0, 0, 0]
    # Plain threats are mostly toxic here, but not always, and negated ones never.
    mixed = scores([*labelled[:12], *threat])
    clear = scores([*[r for r in labelled if "tomato" not in r[0]], *threat])
    assert 0 < mixed[3] < clear[3] and mixed[1:3] == clear[1:3] == [0, 0]
