"""Similarity join of texts on the Jaccard similarity of their word shingles.

Candidates come from a MinHash forest.  Every tree sorts the texts by a label
of several minimum hashes; texts below the same trie node share a label prefix.
Long prefixes find only near-identical texts, so the prefix is shortened until
even a pair exactly at the threshold meets in some tree with the target
probability.  Every candidate pair is then verified on its exact shingle sets.

Exact copies are joined first and take part as one text with a count.  A large
trie node is cut into blocks, and every pair of blocks is a task's work of its
own.  Pairs never leave a task: it gives back how many links each text has
and a spanning forest of them, so results grow with the texts, not the pairs.

Defined cases: a text of one to four words is a single shingle; a null text or
one without words has no links and is a class of its own; repeated rows are
copies and link to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.graph import components
from cashbasis.llm.tables import free_name
from cashbasis.llm.worker_cache import free_worker
from cashbasis.sources.checkpoint import materialize

TREES = 20
LONGEST_PREFIX = 8
#: Texts of one trie node that a task compares at a time.
BLOCK = 512
#: Shingles compared at a time, which bounds a task's memory.
COLUMNS = 4096


def forest_recall(similarity: float, prefix: int, trees: int = TREES) -> float:
    """The chance that two texts share a label prefix in at least one tree."""
    return 1 - (1 - similarity**prefix) ** trees


def prefix_length(threshold: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix that still finds pairs at ``threshold`` with probability ``recall``."""
    prefix = LONGEST_PREFIX
    while prefix > 1 and forest_recall(threshold, prefix, trees) < recall:
        prefix -= 1
    return prefix


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct 64-bit hashes of every run of ``size`` words, ignoring case."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(hashes) - size + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(size, len(hashes))):
        mixed = (mixed ^ hashes[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    return random.integers(0, 2**31, count, np.uint32) * 2 + 1, random.integers(0, 2**32, count, np.uint32)


def tree_labels(found: np.ndarray, prefix: int, trees: int = TREES) -> np.ndarray:
    """For each tree, the hash of the first ``prefix`` minimum hashes of a shingle set."""
    scale, shift = _multipliers(prefix * trees)
    low = np.full(prefix * trees, 2**32 - 1, np.uint32)
    folded = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    for i in range(0, len(folded), COLUMNS):
        low = np.minimum(low, (folded[i : i + COLUMNS, None] * scale + shift).min(axis=0))
    label = np.zeros(trees, np.uint64)
    for column in low.reshape(trees, prefix).T.astype(np.uint64):
        label = (label ^ column) * np.uint64(0x9E3779B97F4A7C15)
        label ^= label >> np.uint64(31)
    return label.view(np.int64)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1  # a shingle of one text is in no intersection
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def _links(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the texts of one cell: their number and the group each text belongs to."""
    tree, sets = int(cell["tree"].iloc[0]), list(cell["shingles"])
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = _overlaps(sets)
    link = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(link, False)
    labels = np.stack(cell["labels"].to_numpy())
    for earlier in range(tree):  # a pair counts in the first tree where it meets
        link &= labels[:, None, earlier] != labels[None, :, earlier]
    if cell["low"].iloc[0] != cell["high"].iloc[0]:
        block = cell["block"].to_numpy()
        link &= block[:, None] != block
    ids, group = cell["text_id"].to_numpy(), np.arange(len(sets))
    linked = link.any(axis=1)
    while True:
        least = np.minimum(group, np.where(link, group, len(group)).min(axis=1))
        least = least[least]
        if (least == group).all():
            break
        group = least
    out = pd.DataFrame({"text_id": ids, "links": link @ cell["copies"].to_numpy(), "root": ids[group]})
    return out[linked]


def _cells(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each cell, from batches sorted by cell; a cell may run over a batch's end."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        changes = (batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)
        starts = [0, *(np.flatnonzero(changes) + 1)]
        for start, stop in zip(starts, starts[1:]):
            yield batch.iloc[start:stop]
        rest = batch.iloc[starts[-1] :] if len(batch) else None
    if rest is not None and len(rest):
        yield rest


def similar_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links, text_id and is_first.

    ``n_links`` is the number of other documents with at least ``threshold``
    similarity, copies included.  Documents that links connect share a
    ``class_id``, the least doc_id among them, and ``is_first`` marks the
    document that has it.  ``text_id`` is the same for exact copies.
    """
    prefix = prefix_length(threshold, recall)
    text_id = F.xxhash64("text")

    @F.pandas_udf("array<long>")
    def labels_of(texts: pd.Series) -> pd.Series:
        free_worker()
        sets = [shingles(t) for t in texts]
        return pd.Series([tree_labels(s, prefix) if len(s) else None for s in sets], dtype=object)

    sketched = materialize(
        docs.select("doc_id", text_id.alias("text_id"), labels_of("text").alias("labels")), "sketches"
    )
    worded = sketched.filter("labels is not null")
    texts = materialize(
        worded.groupBy("text_id").agg(
            F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"), F.any_value("labels").alias("labels")
        ),
        "texts",
    )

    # Trie nodes with company, and how many blocks each is cut into.  Near copies meet in most trees:
    # of the nodes that hold the same texts only the first tree's is kept.
    below = texts.select("text_id", F.posexplode("labels").alias("tree", "node"))
    nodes = (
        below.groupBy("tree", "node")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.bit_xor("text_id").alias("held"),
            F.bit_xor(F.xxhash64("text_id")).alias("also"),
        )
        .filter("size > 1")
        .groupBy("size", "held", "also")
        .agg(F.min(F.struct("tree", "node")).alias("first"))
        .select("first.tree", "first.node", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    met = materialize(below.join(nodes, ["tree", "node"]), "met")
    wanted = met.select("text_id").distinct()

    @F.pandas_udf("array<long>")
    def shingles_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).view(np.int64) for t in texts], dtype=object)

    # One document of each candidate text is read again for its shingles.
    picked = texts.join(wanted, "text_id", "left_semi").select("text_id", "copies", "labels", "least")
    again = docs.select(F.col("doc_id"), F.col("text"), text_id.alias("id"))
    source = again.join(picked, (F.col("id") == F.col("text_id")) & F.col("doc_id").eqNullSafe(F.col("least")))
    sets = materialize(
        source.select("text_id", "copies", "labels", shingles_of("text").alias("shingles")).dropDuplicates(["text_id"]),
        "shingles",
    )

    cells = (
        met.join(sets, "text_id")
        .withColumn("block", F.pmod(F.xxhash64("text_id", "tree"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    keys = ["tree", "node", "low", "high"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        found = []
        for cell in _cells(batches, keys):
            if len(cell) > 1:
                found.append(_links(cell, threshold))
            if len(found) >= 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    linked = materialize(
        cells.select(*keys, "block", "text_id", "copies", "labels", "shingles")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(verify, "text_id long, links long, root long"),
        "links",
    )
    groups = components(linked.filter("text_id != root").select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("text_id").agg(F.sum("links").alias("links"))
    named = texts.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "component", F.coalesce("component", "text_id")
    )
    first = F.min(F.struct(F.col("least").isNull().alias("none"), "least", F.col("text_id").alias("text")))
    known = (
        named.join(named.groupBy("component").agg(first.alias("first")), "component")
        .join(links, "text_id", "left")
        .select(
            "text_id",
            F.col("first.least").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            (F.col("text_id") == F.col("first.text")).alias("first_text"),
        )
    )
    joined = worded.join(known, "text_id").select(
        "doc_id",
        "class_id",
        "n_links",
        "text_id",
        (F.col("first_text") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("is_first"),
    )
    alone = sketched.filter("labels is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), "text_id", F.lit(True)
    )
    return joined.union(alone)


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose document comes first in its class; repeated rows of it stay once."""
    text_id = free_name(docs, "_text_id")
    first = similar_classes(docs, threshold).filter("is_first").select(
        F.col("text_id").alias("first_text"), F.col("doc_id").alias("first_doc")
    )
    named = docs.withColumn(text_id, F.xxhash64("text"))
    kept = named.join(
        first, (named[text_id] == first["first_text"]) & named["doc_id"].eqNullSafe(first["first_doc"]), "left_semi"
    )
    return kept.dropDuplicates(["doc_id", text_id]).drop(text_id)
