"""Toxicity scores from a weighted lexicon that labelled documents teach.

Texts are folded first: lower case, look-alike letters of other scripts and
digit or symbol substitutions back to plain letters, punctuation to spaces.
The lexicon holds word beginnings that are significantly more common in toxic
documents, each weighted by its log odds, and longer phrases around them that
clean documents use (exceptions, which cancel the match).  An Aho-Corasick
automaton finds all of them in one pass over the whole text.  The sum of
weights over the number of words is turned into a probability by a logistic
curve fitted to the labels.

Defined cases: a null or empty text has no match and scores as one; every row
is scored on its own, so repeated rows get equal scores; without toxic labels
every score is 0.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.tables import hash_share
from cashbasis.llm.worker_cache import free_worker
from cashbasis.sources.checkpoint import materialize

#: Letters of other scripts that look like Latin ones, and the letters they stand for.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏвкмнтαοενικρτυ", "aeopcyxijsdhlbkmhtaoevikptu"))
#: Digits and symbols written in place of letters.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas"))
#: Shortest and longest word beginning that can become a lexicon entry.
SHORTEST, LONGEST = 3, 14
#: Toxic documents that must hold a word beginning before it is counted in clean ones.
LEAST_SUPPORT = 4


@functools.cache
def _fold_table() -> dict[int, str]:
    table = {c: " " for c in range(0x250) if not chr(c).isalnum()}
    table |= {ord(k): v for k, v in (LOOKALIKES | SUBSTITUTES).items()}
    table |= {c: " " for c in range(0x2010, 0x2028)}  # dashes and quotation marks
    table |= {c: None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible characters
    return table


def fold(text: str | None) -> str:
    """``text`` as the lexicon sees it: a space before every word."""
    return " " + (text or "").lower().translate(_fold_table())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word beginning, exception phrases, and the fitted curve."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float = 0.0
    intercept: float = -30.0


class _Matcher:
    def __init__(self, weights: dict[str, float], exceptions: frozenset[str]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(" " + term, (len(term) + 1, weight))
        for phrase in exceptions:
            self.automaton.add_word(" " + phrase, (len(phrase) + 1, None))
        if weights:
            self.automaton.make_automaton()
        self.empty = not weights

    def density(self, text: str | None) -> float:
        """Log of one plus the matched weight per thousand words."""
        if self.empty or not text:
            return 0.0
        folded = fold(text)
        found: dict[int, float] = {}
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:  # an exception is longer than the entry it cancels, so it comes later
                found[start] = 0.0
            else:
                found.setdefault(start, weight)
        total = sum(found.values())
        return math.log1p(1000.0 * total / len(folded.split())) if total else 0.0

    def phrases(self, text: str) -> set[str]:
        """Every matched word together with the word after it; a word that ends the text gives none."""
        folded = fold(text)
        starts = {end - length + 2 for end, (length, _) in self.automaton.iter(folded)}
        found = {" ".join(folded[start : start + 80].split()[:2]) for start in starts}
        return {phrase for phrase in found if " " in phrase}


def _sketches(text: str) -> tuple[int, int]:
    """Two minimum hashes of the text's word triples: near copies share one of them."""
    words = fold(text).split()
    triples = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    return tuple(min(xxhash.xxh3_64_intdigest(t, seed) for t in triples) >> 1 for seed in (1, 2))


def _word_beginnings(folded: str) -> set[str]:
    return {w[:n] for w in set(folded.split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _count_by_label(texts: DataFrame, items: Callable[[str], set[str]]) -> DataFrame:
    """Per item, the toxic and clean documents that hold it; each partition sums its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic > 0].update(items(text))
        found = list(seen[0].keys() | seen[1].keys())
        if found:
            yield pd.DataFrame({"item": found, "t": [seen[1][x] for x in found], "c": [seen[0][x] for x in found]})

    parts = texts.select("text", "toxic").mapInPandas(count, "item string, t long, c long")
    return parts.groupBy("item").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int, significance: float) -> dict[str, float]:
    """The significant word beginnings and their weights (log odds).

    ``counts`` has the toxic and clean documents by word beginning, ``toxic``
    and ``clean`` those in all.  An entry must be mostly toxic and pass a
    likelihood-ratio test corrected for the number of candidates.  Of the
    beginnings of one word only the one with the strongest evidence is taken:
    "idiot", not "idi" or "idioti".
    """
    base = toxic / max(1, toxic + clean)
    needed = 2 * math.log(max(1, len(counts)) / significance)
    evidence: dict[str, float] = {}
    for term, (t, c) in counts.items():
        share = t / (t + c)
        if t > c and share > base:
            ratio = 2 * (t * math.log(share / base) + (c and c * math.log((1 - share) / (1 - base))))
            if ratio >= needed:
                evidence[term] = ratio
    weights: dict[str, float] = {}
    beginnings: set[str] = set()  # of the entries taken so far
    for term in sorted(evidence, key=lambda x: (-evidence[x], -len(x), x)):
        if term in beginnings or any(term[:n] in weights for n in range(SHORTEST, len(term))):
            continue
        t, c = counts[term]
        weights[term] = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        beginnings.update(term[:n] for n in range(SHORTEST, len(term)))
    return weights


def _fit_curve(values: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with a small penalty."""
    x = np.stack([values, np.ones_like(values)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (rows * (labels - p)) - 0.01 * coefficients
        curvature = (x * (rows * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        coefficients += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(coefficients[0]), float(coefficients[1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, significance: float = 0.01
) -> ToxicityModel:
    """Learn the lexicon and curve from about ``sample`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null; an
    id with both counts as toxic).  The sample is drawn by a hash of the id.
    Near copies count once, so a text copied a thousand times doesn't teach its
    own words.
    """
    marked = labels.filter("doc_id is not null and toxic is not null")
    share = sample / max(1, marked.count())
    drawn = marked.filter(hash_share(F.col("doc_id")) < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # About ``sample`` ids and flags: a bounded table, so it may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").filter("text is not null")

    @F.pandas_udf("a long, b long")
    def sketches(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sketches(t) for t in text], columns=["a", "b"])

    taught = materialize(
        texts.select("text", "toxic", sketches("text").alias("s"))
        .select("text", "toxic", "s.a", "s.b")
        .dropDuplicates(["a"])
        .dropDuplicates(["b"])
        .select("text", "toxic"),
        "toxicity-sample",
    )
    sizes = {row["toxic"] > 0: row["count"] for row in taught.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)

    # Word beginnings of toxic documents first: only those are then counted in clean ones.
    held = _count_by_label(taught.filter("toxic > 0"), lambda text: _word_beginnings(fold(text)))
    support = {row["item"]: row["t"] for row in held.filter(F.col("t") >= LEAST_SUPPORT).collect()}
    known = frozenset(support)
    also = _count_by_label(taught.filter("toxic <= 0"), lambda text: _word_beginnings(fold(text)) & known)
    in_clean = {row["item"]: row["c"] for row in also.collect()}
    weights = choose_terms({x: (t, in_clean.get(x, 0)) for x, t in support.items()}, toxic, clean, significance)
    if not weights:
        return ToxicityModel({}, frozenset())

    said = _count_by_label(taught, _Matcher(weights, frozenset()).phrases)
    exceptions = frozenset(row["item"] for row in said.filter("t = 0 and c >= 3").collect())

    scored = taught.select("toxic", match_density(F.col("text"), weights, exceptions).alias("density"))
    bins = scored.groupBy(F.round("density", 1).alias("x"), (F.col("toxic") > 0).alias("y")).count().collect()
    curve = _fit_curve(*(np.array([row[k] for row in bins], dtype=float) for k in ("x", "y", "count")))
    return ToxicityModel(weights, exceptions, *curve)


def match_density(text: Column, weights: dict[str, float], exceptions: frozenset[str]) -> Column:
    """Log of one plus the lexicon weight per thousand words of each whole text."""
    made: list[_Matcher] = []

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        if not made:
            free_worker()
            made.append(_Matcher(weights, exceptions))
        return pd.Series([made[0].density(t) for t in texts], dtype="float64")

    return density(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic."""
    density = match_density(text, model.weights, model.exceptions)
    return 1 / (1 + F.exp(-(density * model.slope + model.intercept)))
