"""The text and vector jobs on a folder of corpus tables.

Each is a function of ``(spark, folder)``; the folder holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet tables.  Vocabulary files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbasis.llm import (
    inner_products,
    language,
    licences,
    mixing,
    packing,
    page_text,
    quality,
    resampling,
    similar_texts,
    source_audit,
    token_rollup,
    toxicity,
    vector_graph,
)
from cashbasis.llm.tables import id_remainder, read_table
from cashbasis.llm.vectors import usable
from cashbasis.sources.checkpoint import materialize
from cashbasis.sources.store import new_run_dir


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of similar texts and its number of links (five words, 0.8 or more)."""
    return similar_texts.similar_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family, and whether a template confirms it."""
    docs = read_table(spark, folder, "documents")
    return licences.scan_licences(docs, licences.learn_licences(docs))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1024 ids."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
    return packed.withColumn("length", F.col("length").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The flattest mix of sources that reads none more than twice as often as another."""
    docs = read_table(spark, folder, "documents")
    counted = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("tokens")), "counted")
    return mixing.mix_sources(counted, tokens=F.col("tokens"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = language.learn_languages(docs.filter(~held_out), vocabulary_file("piece_bpe_32k.model"))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per source and language after the documents labelled as low quality are taken out again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    counted = materialize(token_rollup.counted(docs, vocabulary_file("byte_bpe_50k.tiktoken")), "token-counts")
    poor = read_table(spark, folder, "labels").filter("quality = 0").select("doc_id").distinct()
    rollup = token_rollup.TokenRollup(new_run_dir(spark, "token-rollup"))
    rollup.commit(token_rollup.inserts(counted), "load", "byte_bpe_50k")
    rollup.commit(token_rollup.deletes(counted.join(poor, "doc_id", "left_semi")), "low-quality", "byte_bpe_50k")
    return rollup.totals(spark)


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector with all others, on components in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    coded = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double"))
    finite = vectors.filter(usable(F.col("embedding"))).select("vec_id", coded.alias("vector"))
    found = inner_products.top_inner_products(finite, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest other vectors of every 20th one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_graph.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 20)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    text = page_text.main_text(F.col("html"), page_text.learn_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, pair by pair, and the 50 terms each overuses most."""
    return source_audit.source_divergence(read_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to resemble the benchmark texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample_documents(docs, target, percent=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    described = materialize(
        docs.select("doc_id", held_out.alias("held_out"), quality.document_statistics(F.col("text")).alias("statistics")),
        "text-statistics",
    )
    model = quality.learn_quality(described, read_table(spark, folder, "labels").filter(~held_out))
    return described.select(
        "doc_id", "held_out", quality.quality_score(F.col("statistics"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
