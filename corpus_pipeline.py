"""From raw documents to packed training sequences, in five stages.

Every stage is a function of ``(spark, docs, folder)``: it gets the documents
that the stage before it kept and returns its own.  ``folder`` holds the corpus
tables.  ``run`` writes each stage's result as Parquet in the cluster's shared
folder before the next one reads it.

Rows with null ids, texts, sources or languages pass through every stage that
does not name them; a stage on an empty table returns an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbasis.llm import language, mixing, packing, similar_texts, toxicity
from cashbasis.llm.jobs import vocabulary_file
from cashbasis.llm.tables import read_table
from cashbasis.sources.checkpoint import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents whose toxicity is below one half; the labelled ones teach the lexicon."""
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents with an identifiable language; only those without text or letters have none.

    Where no document is labelled, no language can be learnt, and every
    document with a letter is kept.
    """
    model = language.learn_languages(docs, vocabulary_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language.identify_language(F.col("text"), model)["lang"] != language.UNDETERMINED)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies (five words, 0.8 or more)."""
    return similar_texts.one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats the documents of small sources, up to twice, and orders all of them as a mix.

    No document is lost: the largest source is read once.
    """
    return mixing.in_mix_order(mixing.mix_sources(docs, max_repeats=2.0)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a sequence of 1024."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("similar texts", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
