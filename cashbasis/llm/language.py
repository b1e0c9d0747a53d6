"""Language identification by unigram pieces, summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability.  A
word's probability is the sum over all ways to cut it into pieces (the forward
algorithm), so no single segmentation has to be right.  Pieces never cross word
boundaries: a text's log-probability is the sum over its words, and each worker
keeps the values of words it has met.

The piece probabilities are fitted by expectation-maximisation on a bounded,
hash-drawn sample of documents per language.

Defined cases: a null text, or one without a letter, has language ``und`` and
score 0; every row is judged on its own; without any labelled document every
text is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.tables import hash_share
from cashbasis.llm.worker_cache import worker_cache
from cashbasis.sources.checkpoint import materialize

UNDETERMINED = "und"
WORD_START = "▁"
WORDS = re.compile(r"[^\W\d_]+")
#: Probability of a character that no piece of the vocabulary covers.
UNKNOWN_CHARACTER = 1e-7
#: Words longer than this are scored in parts, so that no probability underflows.
LONGEST_WORD = 40
CACHED_WORDS = 1_000_000
PARTS_AT_ONCE, TEXTS_AT_ONCE = 1024, 256


def vocabulary(model_file: str) -> list[str]:
    """The lower-case letter pieces of a sentencepiece model; ``▁`` marks a word's start."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {pieces.id_to_piece(i).lower() for i in range(pieces.get_piece_size())}
    return sorted(p for p in found if p.lstrip(WORD_START).isalpha() and WORD_START not in p[1:])


@dataclass(frozen=True)
class LanguageModel:
    """``pieces[p][k]`` is the probability of piece p in ``languages[k]``."""

    languages: tuple[str, ...]
    pieces: dict[str, tuple[float, ...]] = field(repr=False, hash=False)


def _parts(word: str) -> list[str]:
    marked = WORD_START + word
    return [marked[i : i + LONGEST_WORD] for i in range(0, len(marked), LONGEST_WORD)]


class _Lattice:
    """All ways to cut words into pieces, for many words at once."""

    def __init__(self, model: LanguageModel):
        self.pieces = list(model.pieces)
        self.longest = max(map(len, self.pieces), default=1)
        #: By piece number and language; number 0 stands for no piece.
        self.chances = np.array([(0.0,) * len(model.languages), *model.pieces.values()])
        # A prefix tree: an edge is its parent's number and a character.
        nodes = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[p[:-1]] << 32 | ord(p[-1]), node) for p, node in nodes.items() if p)
        self.edges = np.array([edge for edge, _ in edges] + [np.iinfo(np.int64).max])
        self.targets = np.array([node for _, node in edges] + [0])
        self.numbers = np.zeros(len(nodes), np.int32)
        self.numbers[[nodes[p] for p in self.pieces]] = np.arange(1, len(self.pieces) + 1)

    def cuts(self, parts: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, number of the piece there in each part), by ascending end."""
        size = max(map(len, parts))
        width = size + self.longest
        padded = "".join(part.ljust(width, "\0") for part in parts)
        characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.int64)
        found = np.zeros((self.longest, width, len(parts)), np.int32)
        place = np.flatnonzero(characters)
        node = np.zeros(len(place), np.int64)
        for length in range(self.longest):
            edge = node << 32 | characters[place + length]
            at = np.searchsorted(self.edges, edge)
            there = self.edges[at] == edge
            place, node = place[there], self.targets[at[there]]
            found[length, place % width, place // width] = self.numbers[node]
        used = found.any(axis=2)
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                if used[end - start - 1, start]:
                    yield start, end, found[end - start - 1, start]

    def forward(self, parts: Sequence[str], cuts: Iterable[tuple[int, int, np.ndarray]], chances: np.ndarray) -> np.ndarray:
        """By end, part and language: the probability of the characters before that end, over all segmentations."""
        reached = np.zeros((max(map(len, parts)) + 1, len(parts), chances.shape[1]))
        reached[0] = 1
        done = 0
        for start, end, numbers in cuts:
            for done in range(done + 1, end + 1):
                reached[done] += reached[done - 1] * UNKNOWN_CHARACTER
            reached[end] += reached[start] * chances[numbers]
        for done in range(done + 1, len(reached)):
            reached[done] += reached[done - 1] * UNKNOWN_CHARACTER
        return reached

    def probabilities(self, parts: Sequence[str]) -> np.ndarray:
        """The probability of each part in each language, over all segmentations."""
        reached = self.forward(parts, self.cuts(parts), self.chances)
        return reached[[len(part) for part in parts], np.arange(len(parts))]

    def expected(self, parts: Sequence[str], times: np.ndarray, language: int) -> np.ndarray:
        """By piece number: how often it is expected in parts that occur so many times (forward-backward)."""
        chances, cuts = self.chances[:, [language]], list(self.cuts(parts))
        ahead = self.forward(parts, cuts, chances)[:, :, 0]
        behind, ends = np.zeros_like(ahead), ([len(part) for part in parts], np.arange(len(parts)))
        behind[ends] = times / ahead[ends]
        total, done = np.zeros(len(chances)), len(behind) - 1
        for start, end, numbers in sorted(cuts, key=lambda cut: -cut[1]):
            for done in range(done - 1, end - 1, -1):
                behind[done] += behind[done + 1] * UNKNOWN_CHARACTER
            through = chances[numbers, 0] * behind[end]
            behind[start] += through
            total += np.bincount(numbers, ahead[start] * through, len(total))
        return total


def _batches(parts: Iterable[tuple], size: int = PARTS_AT_ONCE) -> Iterator[list[tuple]]:
    """Tuples that begin with a part, with parts of like length together: a batch takes as many steps as its longest."""
    ordered = sorted(parts, key=lambda row: len(row[0]))
    for i in range(0, len(ordered), size):
        yield ordered[i : i + size]


class _Scorer(dict):
    """Maps a word to its row in ``table``, the log-probabilities by language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.lattice = _Lattice(model)
        self.table = np.zeros((0, len(model.languages)))

    def learn(self, words: set[str]) -> None:
        """Have a row for each of ``words``; earlier words go when there are too many."""
        new = words - self.keys()
        if len(self) + len(new) > len(self.table):
            self.clear()
            new = words
            self.table = np.zeros((max(CACHED_WORDS, len(new)), self.table.shape[1]))
        for word in new:
            self[word] = len(self)
        for some in _batches((part, self[word]) for word in new for part in _parts(word)):
            parts, rows = zip(*some)
            np.add.at(self.table, list(rows), np.log(self.lattice.probabilities(parts)))

    def score(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """Each text's log-probability by language; None without a letter."""
        words = [WORDS.findall(text.lower()) if text else [] for text in texts]
        self.learn(set().union(*words))
        rows = [np.fromiter(map(self.__getitem__, found), np.int64, len(found)) for found in words]
        lettered = [any(map(str.isalpha, text or "")) for text in texts]
        return [self.table[r].sum(axis=0) if there else None for r, there in zip(rows, lettered)]


def _scorer(model: LanguageModel) -> _Scorer:
    """This worker's scorer: the words that one task has met serve the next."""
    return worker_cache(model, lambda: _Scorer(model))


def learn_languages(docs: DataFrame, model_file: str, sample: int = 1_000, rounds: int = 2) -> LanguageModel:
    """Fit piece probabilities on about ``sample`` documents of each ``lang`` value.

    ``docs`` has doc_id, text and lang; rows without a language teach nothing.
    The sample is drawn by a hash of the id, and its texts are read whole.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {})
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample / sizes[k])])
    drawn = labelled.filter(hash_share(F.coalesce(F.col("doc_id"), F.lit(0))) < share[F.col("lang")])

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                seen.update((lang, part) for word in WORDS.findall(text.lower()) for part in _parts(word))
        if seen:
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "word", "n"])

    words = drawn.select("text", "lang").mapInPandas(count_words, "lang string, word string, n long")
    words = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    words = words.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    known = vocabulary(model_file)
    pieces = dict.fromkeys(known, (1.0 / len(known),) * len(languages))
    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], pieces=pieces) -> Iterator[pd.DataFrame]:
            lattice = _Lattice(LanguageModel(languages, pieces))
            total = np.zeros((len(languages), len(pieces) + 1))
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    k = languages.index(lang)
                    for some in _batches(zip(rows["word"], rows["n"])):
                        parts, times = zip(*some)
                        total[k] += lattice.expected(parts, np.array(times, float), k)
            for k, lang in enumerate(languages):
                there = np.flatnonzero(total[k, 1:])
                if len(there):
                    names = [lattice.pieces[i] for i in there]
                    yield pd.DataFrame({"lang": lang, "piece": names, "n": total[k, there + 1]})

        # One row for each piece of the vocabulary and language at most.
        found = words.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece")
        counts = {(row["lang"], row["piece"]): row["n"] for row in found.agg(F.sum("n").alias("n")).collect()}
        totals = [sum(n for (lang, _), n in counts.items() if lang == k) for k in languages]
        pieces = {
            p: tuple((counts.get((k, p), 0.0) + 0.1) / (t + 0.1 * len(known)) for k, t in zip(languages, totals))
            for p in known
        }
    return LanguageModel(languages, pieces)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of the likeliest language (``lang``) and its posterior probability (``score``)."""
    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        scorer, rows = _scorer(model), []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.iloc[start : start + TEXTS_AT_ONCE]
            for total in scorer.score(part) if model.languages else [None] * len(part):
                if total is None:
                    rows.append((UNDETERMINED, 0.0))
                else:
                    best = int(total.argmax())
                    rows.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)
