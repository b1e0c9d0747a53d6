"""Source audit, resampling and quality scores against brute force, and the whole pipeline, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cashbasis.llm import quality, resampling, source_audit, toxicity
from cashbasis.llm.tables import TEXT_PIECE, term_lists

DOCS = "doc_id long, text string, lang string, source string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_docs() -> list[tuple]:
    """Texts of few different words, with nulls, repeated rows, ties and letters of many kinds."""
    pick = random.Random(3)
    terms = ["Ab", "é", "Ünder", "x1y", "c-d", "İ", "zz", "ab", "qu", "K", "ß", "q_r"]
    rows = [
        (i, " ".join(pick.choices(terms, weights=range(1, 13), k=pick.randrange(40))), pick.choice(["en", "fr"]), pick.choice("abc"))
        for i in range(150)
    ]
    return [*rows, *rows[:5], (200, None, "en", "a"), (201, "", None, None), (202, "ab ab", "en", None), (203, "only once", "de", "a"), (204, "once", "de", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).withColumn("lang_n", F.lit("a clashing name"))


def test_source_divergence_equals_a_count_term_by_term(docs, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK", 4)
    found = {tuple(r) for r in source_audit.source_divergence(docs, least_documents=20, top_terms=4).collect()}
    counts, holders = {}, Counter()
    for _, text, lang, source in made_up_docs():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
        for key in ((lang or "", source or ""), (lang or "", None)):
            counts.setdefault(key, Counter()).update(terms)
        holders.update((lang or "", t) for t in set(terms))
    expected = set()
    for lang, source in counts:
        kept = [t for (other, t), n in holders.items() if other == lang and n >= 20]

        def share(key, t):
            return 1 + 10**9 * (counts[lang, key][t] + 5) // (sum(counts[lang, key][x] for x in kept) + 5 * len(kept))

        if source is None:
            continue
        others = [s for other, s in counts if other == lang and s not in (None, source)]
        pairs = [(o, sum(abs(share(source, t) - share(o, t)) for t in kept)) for o in others]
        terms = [(t, share(source, t) - share(None, t)) for t in kept if counts[lang, source][t]]
        parts = {"pair": pairs, "term": [(t, v) for t, v in terms if v > 0]}
        for part, rows in parts.items():
            rows.sort(key=lambda row: (-row[1], row[0].encode()))
            for rank, (item, value) in enumerate(rows if part == "pair" else rows[:4], 1):
                expected.add((lang, source, part, item, value, rank))
    assert found == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_sorting_all_scores(spark, docs, longest):
    target = spark.createDataFrame([("zz zz é",), ("x1y K",), (None,)], "text string")
    drawn = resampling.resample_documents(docs, target, percent=30, longest=longest, buckets=50, least_words=10, seed=9)

    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
        runs = [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(run.encode()) % 50 for run in runs]

    of_docs, of_target = Counter(), Counter()
    for row in made_up_docs():
        of_docs.update(features(row[1])[1])
    for text in ("zz zz é", "x1y K"):
        of_target.update(features(text)[1])
    s, t = of_docs.total(), of_target.total()
    gains = [math.floor(1000 * math.log((of_target[b] + 1) * (s + 50) / ((of_docs[b] + 1) * (t + 50)))) for b in range(50)]
    expected = []
    for doc_id, text, *_ in made_up_docs():
        count, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"9:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([count, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))])
    ranked = sorted((row for row in expected if row[0] >= 10), key=lambda row: (-row[4], row[1]))
    ranks = {id(row): rank for rank, row in enumerate(ranked[: len(ranked) * 30 // 100], 1)}
    wanted = sorted(((*row[1:], ranks.get(id(row), 0)) for row in expected))
    assert sorted(tuple(r[:4]) + (r.rank or 0,) for r in drawn.collect()) == wanted


def test_selection_finds_every_place(spark):
    rows = spark.range(60).select(F.struct((F.col("id") % 20).alias("a"), F.lit(False).alias("b"), F.lit(None).cast("long").alias("c")).alias("key"))
    for wanted in (1, 2, 3, 31, 58, 60):  # every key is there three times
        assert resampling.select_key(rows, wanted, pivots=2) == ((wanted - 1) // 3, False, None)
    assert resampling.select_key(rows, 0) is None


def test_long_texts_are_cut_between_terms():
    text = ("Word1 " + "é" * 30 + " ") * (TEXT_PIECE // 30)
    pieces = list(term_lists(text, resampling.WORD_BYTES))
    assert len(pieces) > 1 and [w for piece in pieces for w in piece] == text.lower().encode().split()
    whole = np.concatenate([found for _, found in resampling.text_features(text, 10_000, 2)])
    assert len(whole) == 2 * len(text.split()) - 1
    assert quality.text_statistics(text)[-3] == 0.0  # no word follows itself


def _page(pick: random.Random, good: bool) -> str:
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(pick.randrange(30, 90))]
    if good:
        return " ".join(w.capitalize() + "." if i % 9 == 0 else w for i, w in enumerate(words))
    return pick.choice([" ".join(words[:2] * 30), " ".join(w + "###" for w in words), " | ".join(words)])


def test_quality_of_held_out_texts(spark):
    pick = random.Random(8)
    rows = [(i, _page(pick, i % 4 > 0), int(i % 4 > 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    described = table.select("doc_id", quality.document_statistics(F.col("text")).alias("statistics"))
    taught = table.filter("doc_id < 800").select("doc_id", "quality").union(spark.createDataFrame([(5, None), (None, 1)], "doc_id long, quality int"))
    model = quality.learn_quality(described, taught)
    scores = described.select("doc_id", quality.quality_score(F.col("statistics"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    right = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scores if r.doc_id >= 800]
    assert np.mean(right) > 0.98


def test_isotonic_curve_rises_and_keeps_the_mean():
    good, rows = np.array([3.0, 1, 0, 6, 4]), np.array([4.0, 4, 2, 8, 4])
    places, chances = quality.isotonic_curve(np.arange(5.0), good, rows)
    assert list(places) == [0.8, 3.0, 4.0] and list(np.round(chances, 6)) == [round(4.5 / 11, 6), round(6.5 / 9, 6), 0.9]


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    assert source_audit.source_divergence(none).count() == 0
    assert resampling.resample_documents(none, none, 10).count() == 0
    assert resampling.resample_documents(docs.limit(3), none, 10, least_words=1000).filter("rank is not null").count() == 0
    described = none.select("doc_id", quality.document_statistics(F.col("text")).alias("statistics"))
    model = quality.learn_quality(described, spark.createDataFrame([], "doc_id long, quality int"))
    some = docs.select("doc_id", quality.document_statistics(F.col("text")).alias("statistics"))
    assert {r.s for r in some.select(quality.quality_score(F.col("statistics"), model).alias("s")).collect()} == {0.5}


def test_pipeline_packs_what_its_stages_keep(spark, docs, scratch):
    docs.drop("lang_n").write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert kept and kept <= {row[0] for row in made_up_docs()} - {200, 201}  # without a letter there is no language
    assert all(r.offset + r.length <= 1024 and len(r.token_ids) == r.length for r in packed)


def test_a_matched_word_at_the_end_is_no_exception_phrase():
    matcher = toxicity._Matcher({"scum": 2.0}, frozenset())  # a made-up lexicon
    assert matcher.phrases("pond scum grows. What scum") == {"scum grows"}
    spared = toxicity._Matcher({"scum": 2.0}, frozenset({"scum grows"}))
    assert spared.density("scum grows") == 0.0 and spared.density("pond scum") > 0.0
