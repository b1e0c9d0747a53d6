"""Mixing sources to target weights: tempered shares realised as block permutations.

Source i holds a share s_i of all tokens.  Its weight is s_i ** a, normalised:
a = 1 keeps the natural mix, a = 0 makes all sources equal.  The exponent is
found by bisection, as the flattest mix that repeats no source more often than
a limit, or the mix with a given entropy.

The budget follows from the weights: the source read least is read exactly
once, so no document is lost, and every other source is repeated in proportion.
Each pass over a source is a pseudo-random permutation of its documents, cut
into bins by a hash.  Bins are dealt to ``blocks`` of the output by their share
of the source's tokens, so every block holds the sources in target proportion.
Sort by (mix_block, mix_order) to read the mix.

Only per-source totals reach Spark's driver.  Documents meet the plan on
(source, bin), so a source with a third of all rows is spread over every bin.

Defined cases: a null source is a source of its own; a document without tokens
is kept with its bin; repeated rows are separate documents; an empty table
gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.llm.tables import free_name
from cashbasis.sources.checkpoint import materialize
from cashbasis.sources.literal import literal_table


def word_count(text: Column) -> Column:
    """White-space separated words: the token measure used unless another is given."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tempered(shares: Sequence[float], exponent: float) -> list[float]:
    """``shares`` raised to ``exponent`` and normalised."""
    powers = [s**exponent for s in shares]
    return [p / sum(powers) for p in powers]


def bisect_exponent(reaches: Callable[[float], bool], high: float = 1.0) -> float:
    """The smallest exponent from 0 to ``high`` for which ``reaches`` holds; it must hold from there to ``high``."""
    if reaches(0.0):
        return 0.0
    low = 0.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if reaches(middle) else (middle, high)
    return high


def source_passes(tokens: dict, max_repeats: float, entropy: float | None = None) -> dict:
    """How many passes over each source realise the mix; the least is 1.

    With ``entropy`` (in nats) the exponent is the smallest whose mix has at
    most that entropy, and ``max_repeats`` still holds.  An entropy below that of
    the natural mix takes an exponent above 1.  A ValueError says that no mix
    meets both.
    """
    held = {k: n for k, n in tokens.items() if n > 0}
    shares = [n / sum(held.values()) for n in held.values()]

    def passes(exponent: float) -> list[float]:
        rates = [w / s for w, s in zip(tempered(shares, exponent), shares)]
        return [r / min(rates) for r in rates]

    def concentrated(exponent: float) -> bool:
        return entropy is None or -sum(w * math.log(w) for w in tempered(shares, exponent) if w) <= entropy + 1e-12

    def reaches(exponent: float) -> bool:
        return concentrated(exponent) and max(passes(exponent)) <= max_repeats

    if held and not concentrated(1.0):
        high = next((e for e in (2.0, 4.0, 8.0, 16.0, 32.0) if concentrated(e)), None)
        exponent = high and bisect_exponent(concentrated, high)
        if not exponent or max(passes(exponent)) > max_repeats:
            raise ValueError(f"no mix has an entropy of {entropy} and reads no source over {max_repeats} times")
        return {k: dict(zip(held, passes(exponent))).get(k, 1.0) for k in tokens}
    found = dict(zip(held, passes(bisect_exponent(reaches)))) if held else {}
    return {k: found.get(k, 1.0) for k in tokens}


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    entropy: float | None = None,
    tokens: Column | None = None,
    bins: int = 1024,
    blocks: int = 64,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs``, repeated to the target mix.

    Adds mix_pass (from 0), mix_block and mix_order; names that ``docs`` already
    has get an underscore.  A last, partial pass takes the bins that fit its
    token budget, the nearest whole bin.
    """
    spark = docs.sparkSession
    order, key, bin_, size = (free_name(docs, k) for k in ("mix_order", "_source_key", "_bin", "_tokens"))
    identity = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    counted = docs.withColumns(
        {
            key: F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none")),
            order: F.xxhash64(*identity, F.lit(seed)),
            size: word_count(F.col("text")) if tokens is None else tokens,
        }
    ).withColumn(bin_, F.pmod(F.xxhash64(order, F.lit("bin")), F.lit(bins)))

    held = materialize(
        counted.groupBy(F.col(key).alias("key"), F.col(bin_).alias("bin")).agg(F.sum(size).alias("n")), "source-bins"
    )
    totals = {row["key"]: row["n"] for row in held.groupBy("key").agg(F.sum("n").alias("n")).collect()}
    passes = source_passes(totals, max_repeats, entropy)
    rates = literal_table(
        spark,
        [(k, float(totals[k]), rate, math.ceil(rate - 1e-9)) for k, rate in passes.items()],
        T.StructType.fromDDL("key string, total double, rate double, last int"),
    )

    # The plan: each pass deals the bins of a source in another order; a bin's place is its share of the budget.
    planned = held.join(rates, "key").withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("last") - 1)))
    dealt = Window.partitionBy("key", "pass").orderBy(F.xxhash64("bin", "pass", F.lit(seed)), "bin")
    middle = F.coalesce((F.sum("n").over(dealt) - F.col("n") / 2) / F.nullif(F.col("total"), F.lit(0.0)), F.lit(0.0))
    plan = (
        planned.withColumn("place", F.col("pass") + middle)
        .filter((F.col("place") < F.col("rate")) | (F.col("pass") == 0))
        .select(
            F.col("key").alias(key),
            F.col("bin").alias(bin_),
            F.col("pass").alias(free_name(docs, "mix_pass")),
            F.least(F.floor(F.col("place") / F.col("rate") * blocks), F.lit(blocks - 1))
            .cast("int")
            .alias(free_name(docs, "mix_block")),
        )
    )
    return counted.join(plan, [key, bin_]).drop(key, bin_, size)


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The rows of a mix dealt and sorted so that reading its partitions in turn reads the mix."""
    return mixed.repartitionByRange("mix_block", "mix_order").sortWithinPartitions("mix_block", "mix_order")
