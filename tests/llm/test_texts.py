"""Text operators on small rows, against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cashbasis.llm import language, licences, mixing, packing, similar_texts, token_rollup, toxicity
from cashbasis.llm.tokens import encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, lang string, source string"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls in every column, empty and long texts, repeated rows and repeated ids."""
    long_text = " ".join(words(1, 5000))
    near = words(2, 60)
    rows = [
        (1, long_text, "en", "a"), (1, long_text, "en", "a"), (2, None, None, None), (None, "one two", "en", "b"),
        (3, "", "en", "a"), (4, "  \n ", "fr", "a"), (5, " ".join(near), "en", "b"),
        (6, " ".join(near[:-1]), "en", "b"), (7, " ".join(words(3, 60)), None, "b"), (7, "one two", "en", None),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_token_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(4)
    texts = ["".join(pick.choices(["a", "Be", " ", "  ", "\n", "\t", "'s", "é", "²", "12", "!", " "], k=40)) for _ in range(500)]
    for text in [*texts, "", " ", "a ", "x\n ", "x \n y", "x<|endoftext|>y"]:
        ids = np.frombuffer(encoder(RANKS).id_bytes(text), "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_places_every_piece_once(odd_docs):
    rows = packing.pack_documents(odd_docs, RANKS, capacity=64, keep_ids=True).collect()
    used: dict[int, list] = {}
    for row in rows:
        assert 1 <= row.length <= 64 and len(row.token_ids) == row.length
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(used) <= -(-sum(r.length for r in rows) // 64) + 1
    assert sum(r.length == 1 and r.doc_id in (2, 3) for r in rows) == 2


def test_packing_never_shuffles_token_ids(odd_docs, capsys):
    docs = odd_docs.repartition(3)
    packing.pack_documents(docs, RANKS, capacity=64, keep_ids=True).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    assert any("token_ids" in node for node in nodes)
    assert not [node for node in nodes if ") Exchange" in node and "token_ids" in node]


def test_packing_an_empty_table(odd_docs):
    assert packing.pack_documents(odd_docs.limit(0), RANKS).count() == 0


def test_best_fit_plan_covers_each_rank():
    counts = [0, 5, 0, 7, 4, 0, 3, 0, 2]
    ranks = {n: [] for n in range(9)}
    for length, first, last, *_ in packing.plan_best_fit(counts, 8):
        ranks[length] += range(first, last + 1)
    assert all(sorted(found) == list(range(counts[n])) for n, found in ranks.items())


def test_similar_texts_against_all_pairs(spark):
    pick = random.Random(6)
    bases = [words(i, pick.randint(4, 80)) for i in range(12)]
    texts = []
    for i in range(150):
        text = list(pick.choice(bases))
        for _ in range(pick.randint(0, 3)):
            text[pick.randrange(len(text))] = "edited"
        texts.append(" ".join(text))
    sets = [set(similar_texts.shingles(t).tolist()) for t in texts]
    links = {i: set() for i in range(150)}
    for i, j in combinations(range(150), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i].add(j)
            links[j].add(i)
    least = {i: i for i in links}
    for _ in links:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts.similar_classes(docs).collect()}
    assert found == {i: (least[i], len(links[i])) for i in links}


def test_one_of_each_class_keeps_odd_rows(odd_docs):
    kept = similar_texts.one_of_each_class(odd_docs.withColumn("_text_id", F.lit("own")))
    assert kept.columns == [*odd_docs.columns, "_text_id"]
    found = kept.collect()
    assert sorted(r.doc_id for r in found if r.doc_id in (1, 5, 6)) == [1, 5]
    assert sum(r.text == "one two" for r in found) == 1
    assert similar_texts.one_of_each_class(odd_docs.limit(0)).count() == 0


def test_toxicity_learns_words_and_sees_through_disguises(spark):
    # Made-up texts: the word "grubble" marks the toxic ones.
    rows = [(i, " ".join(words(i, 30) + ["grubble"] * (i % 4 == 0) + words(i + 9999, 30)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert "grubble" in model.weights
    texts = ["you GRU88LE here", "you grubblе here", "calm words only", "", None]  # digits; a Cyrillic letter
    tried = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r.s for r in tried.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:]) >= 0
    unlabelled = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert tried.select(F.max(toxicity.toxicity_score(F.col("text"), unlabelled))).first()[0] < 1e-6


def test_languages_on_held_out_documents(spark, data_dir, odd_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.learn_languages(docs.filter("doc_id % 3 != 0"), vocabulary, sample=100)
    found = docs.filter("doc_id % 3 = 0").select("lang", language.identify_language(F.col("text"), model)["lang"].alias("p"))
    assert found.filter("lang = p").count() >= 0.98 * found.count()
    odd = odd_docs.select("doc_id", language.identify_language(F.col("text"), model)["lang"].alias("p")).collect()
    assert {r.doc_id for r in odd if r.p == "und"} == {2, 3, 4}


def test_unlabelled_documents_with_letters_are_kept(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.drop_unknown_language(spark, unlabelled, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 5, 6, 7, 7]


def test_forward_sums_all_segmentations():
    model = language.LanguageModel(("x",), {"▁": (0.1,), "a": (0.2,), "b": (0.3,), "ab": (0.4,), "▁a": (0.5,)})
    lattice = language._Lattice(model)
    expected = 0.1 * 0.2 * 0.3 + 0.1 * 0.4 + 0.5 * 0.3
    assert np.isclose(lattice.probabilities(["▁ab"])[0, 0], expected, rtol=1e-4)
    pieces = dict(zip(model.pieces, lattice.expected(["▁ab"], np.array([3.0]), 0)[1:]))
    assert np.isclose(pieces["ab"], 3 * 0.1 * 0.4 / expected, rtol=1e-4)
    assert np.isclose(pieces["b"], 3 * (0.1 * 0.2 + 0.5) * 0.3 / expected, rtol=1e-4)


def test_licences_in_odd_documents(spark):
    rows = [
        (1, "Some words.\nReleased under the MIT License."), (1, "Some words.\nReleased under the MIT License."),
        (2, None), (3, ""), (4, "No permission for dogs here today"), (None, "Licensed under the Apache License, Version 2.0."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    found = licences.scan_licences(docs, licences.learn_licences(docs)).filter("confirmed")
    assert sorted((r.doc_id or 0, r.paragraph, r.family) for r in found.collect()) == [
        (0, 0, "apache-2.0"), (1, 1, "mit"), (1, 1, "mit"),
    ]


def test_licences_without_the_word_licence(spark):
    # Made-up documents.
    texts = ["Some words.\nAll rights reserved.", "Released under CC BY-SA 4.0", "GPLv3", "The dog sat on the mat.\nIt slept."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    found = licences.scan_licences(docs, licences.learn_licences(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [
        (0, 1, "rights-reserved"), (1, 0, "cc-by-sa-4.0"), (2, 0, "gpl-3.0"),
    ]


def test_sister_licences_are_told_apart(spark):
    # Made-up documents; the last licence has no template.
    wanted = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "Licensed under the GNU General Public License version 3": "gpl-3.0",
        "This library is licensed under the GNU Lesser General Public License version 2.1": "lgpl",
        "Licensed under the GNU Affero General Public License version 3": "agpl-3.0",
        "This work is licensed under CC BY-ND 4.0": "cc-by-nd-4.0",
        "Released under CC0 1.0.": "cc0-1.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction': "mit",
        "Licensed under the Eclipse Public License 2.0": "unknown",
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string").withColumn("source", F.lit("s"))
    found = licences.scan_licences(docs, licences.learn_licences(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 0, f) for i, f in enumerate(wanted.values())]


def test_least_probability_has_the_fewest_errors():
    assert licences.least_probability([0.2, 0.8, 0.9, 0.9], [0.3, 0.4, 0.95]) == 0.8
    assert licences.least_probability([0.7, 0.9], []) == 0.7
    assert licences.least_probability([], [0.9]) == 0.5


def test_no_documents_have_no_licences(spark):
    docs = spark.createDataFrame([], DOCS)
    assert licences.scan_licences(docs, licences.learn_licences(docs)).collect() == []


def test_mix_keeps_all_documents_and_repeats_small_sources(spark):
    rows = [(i, "word " * 10, "en", "big" if i % 10 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("mix_pass", F.lit("own"))
    mixed = mixing.mix_sources(docs, max_repeats=2.0, bins=64, blocks=4)
    assert mixed.select("doc_id").distinct().count() == 2000
    assert mixed.filter("source = 'big'").count() == 1800
    assert abs(mixed.filter("source is null").count() - 400) <= 20
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_entropy_target_is_met():
    passes = mixing.source_passes({"a": 800, "b": 150, "c": 50}, max_repeats=100, entropy=0.9)
    weights = np.array([800 * passes["a"], 150 * passes["b"], 50 * passes["c"]])
    weights /= weights.sum()
    assert np.isclose(-(weights * np.log(weights)).sum(), 0.9, atol=1e-6)


def test_entropy_below_the_natural_mix():
    tokens = {"a": 800, "b": 150, "c": 50}
    passes = mixing.source_passes(tokens, max_repeats=100, entropy=0.3)
    weights = np.array([n * passes[k] for k, n in tokens.items()])
    weights /= weights.sum()
    assert np.isclose(-(weights * np.log(weights)).sum(), 0.3, atol=1e-6)
    for tried, most in ((tokens, 1.5), ({"a": 1, "b": 1}, 100)):
        with pytest.raises(ValueError):
            mixing.source_passes(tried, max_repeats=most, entropy=0.3)


def test_token_rollup_follows_changes_and_ignores_a_repeated_commit(spark, odd_docs, scratch):
    counted = token_rollup.counted(odd_docs, RANKS)
    assert {r.tokens for r in counted.filter("doc_id in (2, 3)").collect()} == {0}
    rollup = token_rollup.TokenRollup(scratch + "/rollup")
    rollup.commit(token_rollup.inserts(counted), "1", "v1")
    before = rollup.totals(spark).agg(F.sum("documents"), F.sum("tokens")).first()
    rollup.commit(token_rollup.inserts(counted), "1", "v1")
    assert rollup.totals(spark).agg(F.sum("documents"), F.sum("tokens")).first() == before
    assert before[0] == odd_docs.count()
    # Every row is replaced by the two copies of document 1.
    rollup.commit(token_rollup.revisions(counted, counted.filter("doc_id = 1")), "2/late", "v1")
    assert [(r.source, r.documents) for r in rollup.totals(spark).collect()] == [("a", 2)]
    # The same batch once more, found to hold nothing: its changes are gone.
    rollup.commit(token_rollup.inserts(counted.filter("false")), "2/late", "v1")
    assert rollup.totals(spark).agg(F.sum("documents"), F.sum("tokens")).first() == before
