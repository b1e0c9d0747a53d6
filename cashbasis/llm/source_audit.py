"""How the sources of each language differ: pairs of sources, and the terms each overuses.

Terms are runs of letters.  A language keeps the terms that enough of its
documents hold, and every source gives each kept term a smoothed share in whole
billionths, so all sums are exact.

Two sources are compared by their counts, not term by term.  For every (source,
count) the terms with that count are a set of bits.  The bits that two sets
share, counted, say how many terms have one count here and the other there, and
that number is multiplied by the difference of the two shares.  Terms that a
source never uses are the complement of its other sets.  The kept terms are
dealt into blocks of a few hundred, which are compared by separate tasks and
summed, so neither a large vocabulary nor a large source meets in one task.

Defined cases: null text, language and source count as empty ones; repeated
rows count each; a source without terms takes part with count 0 for each; a
language that keeps no term has differences of 0 and no term rows; a very long
text is read in pieces; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbasis.llm.tables import term_lists
from cashbasis.sources.checkpoint import materialize

#: ASCII letters and everything beyond ASCII belong to terms.
TERM_BYTES = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Added to every count before shares are taken, and the whole that shares are parts of.
SMOOTHING, WHOLE = 5, 1_000_000_000
#: Different terms that a task counts before it hands on its sums.
TERMS_AT_ONCE = 400_000
#: Kept terms in a block, and sources whose sets are compared with one at a time.
BLOCK, SOURCES_AT_ONCE = 512, 64


def source_terms(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: its occurrences ``n`` and the ``documents`` that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, holders = defaultdict(Counter), defaultdict(Counter)

        def sums() -> pd.DataFrame:
            rows = [(*key, t.decode(), n, holders[key][t]) for key, found in words.items() for t, n in found.items()]
            words.clear()
            holders.clear()
            return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                key, seen = (lang, source), set()
                for terms in term_lists(text, TERM_BYTES):
                    words[key].update(terms)
                    seen.update(terms)
                holders[key].update(seen)
            if sum(map(len, words.values())) > TERMS_AT_ONCE:
                yield sums()
        if words:
            yield sums()

    parts = docs.select("lang", "source", "text").mapInPandas(
        count, "lang string, source string, term string, n long, documents long"
    )
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """Terms that enough documents of a language hold, each with its place in a block.

    Columns: lang, term, lang_n, terms (kept in the language), block, place.
    """
    totals = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= least_documents)
        .drop("documents")
    )
    sizes = totals.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK))
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    # Dealt by block, so that the terms of one language are not numbered by a single task.
    dealt = totals.join(sizes, "lang").withColumn("block", block).repartition("lang", "block")
    return dealt.withColumn("place", F.row_number().over(in_block) - 1)


def count_sets(cells: DataFrame) -> DataFrame:
    """The terms of each (lang, block, source, count ``n``) as bits: one row for each word of 64 that has any."""
    bit = F.expr("shiftleft(1L, place % 64)")
    return cells.groupBy("lang", "block", "source", "n", F.expr("place div 64").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The differences of all pairs of sources, summed over the terms of one block."""
    size = int(rows["size"].iloc[0])
    width = -(-size // 64)
    full = np.packbits(np.arange(width * 64) < size, bitorder="little").view("<u8")
    names, sets, shares = [], [], []
    for name, own in rows.groupby("source", sort=True):
        counts, level = np.unique(own["n"].to_numpy(), return_inverse=True)  # count 0 is always there, and first
        bits = np.zeros((len(counts), width), np.uint64)
        np.bitwise_or.at(bits, (level, own["word"].to_numpy()), own["bits"].to_numpy().view(np.uint64))
        bits[0] = full & ~np.bitwise_or.reduce(bits, axis=0)
        whole = int(own["source_n"].iloc[0]) + SMOOTHING * int(own["terms"].iloc[0])
        names.append(name)
        sets.append(bits)
        shares.append(np.array([1 + WHOLE * (int(c) + SMOOTHING) // whole for c in counts], np.int64))
    found = []
    for start in range(0, len(names), SOURCES_AT_ONCE):
        part = slice(start, start + SOURCES_AT_ONCE)
        others, other_shares = np.concatenate(sets[part]), np.concatenate(shares[part])
        first = np.cumsum([0, *map(len, sets[part])])[:-1]
        for name, bits, share in zip(names, sets, shares):
            total = np.zeros(len(others), np.int64)
            for one, p in zip(bits, share):
                total += np.bitwise_count(one & others).sum(axis=1, dtype=np.int64) * np.abs(p - other_shares)
            found += [(name, o, v) for o, v in zip(names[part], np.add.reduceat(total, first)) if o != name]
    result = pd.DataFrame(found, columns=["source", "item", "value"])
    result.insert(0, "lang", rows["lang"].iloc[0])
    return result


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Per (lang, source): its difference from every other source, and the terms it overuses most.

    Columns: lang, source, part ('pair' or 'term'), item, value, rank.
    """
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text")}
    docs = docs.select(*[value.alias(name) for name, value in text.items()])
    counts = materialize(source_terms(docs), "source-terms")
    kept = materialize(kept_terms(counts, least_documents), "kept-terms")
    cells = materialize(counts.drop("documents").join(kept, ["lang", "term"]), "kept-counts")

    sources = docs.select("lang", "source").distinct()
    blocks = kept.groupBy("lang", "block", "terms").agg(F.count(F.lit(1)).alias("size"))
    used = cells.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    sources = materialize(sources.join(used, ["lang", "source"], "left").fillna(0, ["source_n"]), "sources")

    # Every source has a set for count 0 in every block; its bits are filled in there.
    unused = sources.join(blocks, "lang").select(
        "lang", "block", "source", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("word"),
        F.lit(0).cast("long").alias("bits"),
    )
    sets = count_sets(cells).unionByName(unused).join(sources, ["lang", "source"]).join(blocks, ["lang", "block"])
    compared = sets.groupBy("lang", "block").applyInPandas(
        _compare_block, "lang string, source string, item string, value long"
    )
    # A language without kept terms has no blocks, but its sources are still compared: they don't differ.
    names = sources.select("lang", "source")
    bare = names.join(kept.select("lang").distinct(), "lang", "left_anti")
    equal = bare.join(bare.withColumnRenamed("source", "item"), "lang").filter("source != item").withColumn(
        "value", F.lit(0).cast("long")
    )
    pairs = compared.unionByName(equal).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    lang_totals = kept.groupBy("lang").agg(F.sum("lang_n").alias("all_n"))

    def share(n: str, whole: str) -> str:
        return f"1 + cast({WHOLE} * cast({n} + {SMOOTHING} as decimal(26, 0)) as decimal(38, 0)) div ({whole} + {SMOOTHING} * terms)"

    overused = (
        cells.join(sources, ["lang", "source"])
        .join(lang_totals, "lang")
        .select(
            "lang", "source", F.col("term").alias("item"),
            F.expr(f"({share('n', 'source_n')}) - ({share('lang_n', 'all_n')})").alias("value"),
        )
        .filter("value > 0")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (
        pairs.withColumn("rank", rank)
        .withColumn("part", F.lit("pair"))
        .select(*columns)
        .unionByName(
            overused.withColumn("rank", rank)
            .filter(F.col("rank") <= top_terms)
            .withColumn("part", F.lit("term"))
            .select(*columns)
        )
    )
