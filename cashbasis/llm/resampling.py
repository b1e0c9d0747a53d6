"""Drawing the documents that look most like a target text collection, at random.

Every feature (a run of words) falls into one of a fixed number of buckets.  How
much more common a bucket is in the target than in the documents gives its
gain, and a document's weight is the mean gain of its features.  Adding Gumbel
noise to the weights and keeping the highest scores draws without replacement,
with chances that grow with the weight.  The noise is a hash of the document's
id, so a draw can be repeated.

The highest scores are found by a distributed quickselect: a few keys picked at
random split the rows that are still in question, exact counts on both sides
of each key say between which two the last winner lies, and only those rows
are looked at again.  Nothing is sorted but the winners.

Defined cases: a null or empty text has no features and weight 0; repeated rows
take part each, and among rows equal in score and id the draw takes as many as
it needs; a null id comes after all others; a very long text is read in pieces;
an empty table, or one whose texts are all too short, has no winners.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.llm.tables import term_lists
from cashbasis.llm.worker_cache import worker_cache
from cashbasis.sources.checkpoint import materialize

#: ASCII digits and letters and everything beyond ASCII belong to words.
WORD_BYTES = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Features whose bucket a worker remembers.
CACHED_FEATURES = 200_000
#: Keys that split the remaining rows in each round of the selection.
PIVOTS = 32


class _Buckets(dict):
    """Maps a feature to its bucket."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket


def text_features(text: str | None, buckets: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words, and the bucket of each run of 1 to ``longest`` words, for each piece of a text."""
    bucket, last = worker_cache(("buckets", buckets), lambda: _Buckets(buckets)), []
    for words in term_lists(text, WORD_BYTES):
        features = list(words)
        joined = last + words  # runs may begin in the piece before
        for length in range(2, longest + 1):
            begin = max(0, len(last) - length + 1)
            features += [b" ".join(joined[i : i + length]) for i in range(begin, len(joined) - length + 1)]
        last = joined[len(joined) - longest + 1 :] if longest > 1 else []
        yield len(words), np.fromiter(map(bucket.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` (a column ``text``) fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in text_features(text, buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    parts = texts.select("text").mapInPandas(count, "bucket long, n long")
    result = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more common each bucket is in the target."""
    size, of_documents, of_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (of_documents + size) / ((s + 1) * (of_target + size))))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        np.int64,
    )


def text_weight(text: Column, gains: np.ndarray, longest: int) -> Column:
    """A struct of each text's n_words, n_features and weight, the floored mean gain of its features."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = features = total = 0
            for n, found in text_features(text, len(gains), longest):
                words, features, total = words + n, features + len(found), total + int(gains[found].sum())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends only on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def _key(score: str = "score", tie: str = "doc_id") -> Column:
    """Sorts the highest score first, then the smallest id, then rows without one."""
    return F.struct((-F.col(score)).alias("a"), F.col(tie).isNull().alias("b"), F.col(tie).alias("c"))


def select_key(rows: DataFrame, wanted: int, pivots: int = PIVOTS) -> tuple | None:
    """The ``wanted``-th smallest value of the struct column ``key``, by distributed quickselect.

    None if no row is wanted; there must be at least ``wanted`` rows.  A round
    picks keys at random from the rows in question and counts, for each, the
    rows before it and equal to it.
    """
    if wanted < 1:
        return None
    kind = rows.schema["key"].dataType
    low = high = None

    def literal(key: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, kind.fields)])

    while True:
        left = rows
        if low is not None:
            left = left.filter(F.col("key") > literal(low))
        if high is not None:
            left = left.filter(F.col("key") < literal(high))
        picked = sorted({tuple(r["key"]) for r in left.orderBy(F.rand()).limit(pivots).collect()}, key=_python_order)
        sides = []
        for i, key in enumerate(picked):
            sides.append(F.count(F.when(F.col("key") < literal(key), 1)).alias(f"before{i}"))
            sides.append(F.count(F.when(F.col("key") == literal(key), 1)).alias(f"equal{i}"))
        counts = left.agg(*sides).first()
        passed = 0  # rows in question that come before the new lower end
        for i, key in enumerate(picked):
            before, equal = counts[f"before{i}"], counts[f"equal{i}"]
            if before < wanted <= before + equal:
                return key
            if wanted <= before:
                high = key
                break
            low, passed = key, before + equal
        wanted -= passed


def _python_order(key: tuple) -> tuple:
    return key[0], key[1], key[2] if key[2] is not None else 0


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the highest scores of ``percent`` % of the eligible rows, else null.

    ``scored`` (doc_id, score) must be a written table, as it is read several
    times.  The winners are dealt to tasks by ranges of their keys; each task
    ranks its own, and the sizes of the ranges before it do the rest.
    """
    columns = scored.columns
    rows = scored.withColumns({"key": _key(), "_in": F.coalesce(eligible, F.lit(False))})
    wanted = rows.filter("_in").count() * percent // 100
    last = select_key(rows.filter("_in").select("key"), wanted)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    end = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(last, rows.schema["key"].dataType.fields)])
    wins = F.col("_in") & (F.col("key") <= end)
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(
        rows.filter(wins).repartitionByRange(parts, "key").select(*columns, F.spark_partition_id().alias("_range")),
        "winners",
    )
    # One row for each range.
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(_key()))
    ranked = dealt.withColumn("_own", own).join(F.broadcast(offsets), "_range").withColumn("rank", F.col("_own") + F.col("_before"))
    # More rows than wanted only where several are equal in score and id.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))
    others = rows.filter(~wins).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns, "rank").unionByName(others.select(*columns, "rank"))


def resample_documents(
    docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, buckets: int = 10_000,
    least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``least_words`` words, those like ``target`` more often.

    ``docs`` has doc_id and text, ``target`` text.  Returns every document:
    doc_id, n_features, weight, score, and rank where it is drawn.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    weighed = docs.select("doc_id", text_weight(F.col("text"), gains, longest).alias("_w")).select("doc_id", "_w.*")
    scored = materialize(
        weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "document-scores"
    )
    drawn = draw_highest(scored, F.col("n_words") >= least_words, percent)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
