"""Token counts by source, language and tokenizer version, kept current by signed changes.

Every change of a document is a signed row: an insert counts its text once, a
delete counts it minus once, and a revision is the delete of the old text with
the insert of the new one.  A batch of changes is summed into a small delta
per (source, lang, tokenizer) and written under its batch id.  Totals are the
sum of all deltas, so earlier documents are never read again.

A batch is committed by writing its folder whole; committing a batch id again,
after a failure or with corrected rows, replaces the same folder.

Defined cases: a null or empty text has no tokens but counts as a document;
null source or language is a group of its own; repeated rows count each time;
groups whose documents have all been deleted are left out of the totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbasis.llm.tokens import encoder

KEYS = ("source", "lang", "tokenizer")
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string"


def token_count(text: Column, ranks_file: str) -> Column:
    """The number of ids of each whole text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks_file)
        return pd.Series([len(encode.id_bytes(t)) // 4 for t in texts], dtype="int64")

    return count(text)


def counted(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Every row of ``docs`` with its text replaced by its number of ``tokens``.

    Write the result before it is used more than once: texts are then read and
    counted a single time, and only narrow rows meet in joins.
    """
    tokens = token_count(F.col("text"), ranks_file).alias("tokens")
    return docs.select(*[c for c in docs.columns if c not in ("text", "tokens")], tokens)


def inserts(documents: DataFrame) -> DataFrame:
    """Changes that add every row of ``documents`` (source, lang, tokens)."""
    return documents.select("source", "lang", "tokens", F.lit(1).alias("sign"))


def deletes(documents: DataFrame) -> DataFrame:
    """Changes that take every row of ``documents``, with the tokens it was counted with, away."""
    return documents.select("source", "lang", "tokens", F.lit(-1).alias("sign"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the rows of ``old`` by those of ``new``."""
    return deletes(old).unionByName(inserts(new))


@dataclass(frozen=True)
class TokenRollup:
    """A rollup stored under ``folder``, one sub-folder for each committed batch."""

    folder: str

    def commit(self, changes: DataFrame, batch_id: str, tokenizer: str) -> None:
        """Add a batch of signed changes; the latest commit of a batch id counts, also if it has no rows."""
        delta = changes.groupBy("source", "lang").agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
        )
        named = delta.select(
            F.col("source").cast("string"), F.col("lang").cast("string"), F.lit(tokenizer).alias("tokenizer"),
            "documents", "tokens",
        )
        named.write.mode("overwrite").parquet(f"{self.folder}/batch_id={quote(batch_id, safe='')}")

    def totals(self, spark: SparkSession) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version, over all batches."""
        deltas = spark.read.schema(DELTA_SCHEMA).parquet(self.folder)
        summed = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.filter("documents != 0 or tokens != 0")
