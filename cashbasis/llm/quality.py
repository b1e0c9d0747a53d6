"""Quality scores from document statistics, by a kernel classifier that labels teach.

A text is described by a few statistics: its length, its mix of letters, digits
and symbols, and how often words and lines repeat.  Random Fourier features
turn the statistics into a vector whose inner products approximate a Gaussian
kernel, so a linear fit on them is a kernel method without a kernel matrix.
The ridge fit needs only sums over the labelled rows: every partition sums its
own part of the normal equations, and Spark adds them up.  An isotonic curve,
fitted to labelled rows that the ridge fit didn't see, turns its result into
a probability.

Defined cases: a null text is an empty one, and both get a score from their
statistics; every row is scored on its own; a document with several labels
teaches each of them; without labels every score is 0.5; very long texts are
read whole, in pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.tables import hash_share, term_lists

_SPACES = b" \t\n\r\x0b\x0c"
_NOT_SPACE = bytes(b for b in range(256) if b not in _SPACES)
#: Classes of bytes whose shares of a text are statistics.
_CLASSES = {
    "capitals": bytes(range(0x41, 0x5B)),
    "digits": bytes(range(0x30, 0x3A)),
    "usual marks": b".,;:!?'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond ASCII": bytes(range(0x80, 0x100)),
    "line ends": b"\n",
}
_CLASS_OF = np.array([[b in members for members in _CLASSES.values()] for b in range(256)], float)

#: Random features, and the share of labelled rows that only calibrate.
FEATURES, CALIBRATING = 160, 0.3
#: Steps of the ridge fit's result in which labels are counted for the calibration.
STEPS = 400


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text."""
    data = (text or "").encode()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF / max(1, len(data))
    seen: Counter[bytes] = Counter()
    repeats, last = 0, None
    for words in term_lists(text, _NOT_SPACE):
        seen.update(words)
        repeats += sum(map(bytes.__eq__, words[1:], words)) + (words[:1] == [last])
        last = words[-1] if words else last
    count = max(1, seen.total())
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    return [
        *shares.tolist(),
        np.log1p(len(data)),
        np.log1p(sum(map(len, seen)) / max(1, len(seen))),  # mean length of the different words
        np.log1p(max(map(len, seen), default=0)),
        np.log(max(1, len(seen)) / count),
        np.log(max(1, len(seen)) / count) / np.log1p(count),
        max(seen.values(), default=0) / count,
        repeats / count,
        1 - len(lines) / max(1, lines.total()),
        np.log1p(count / max(1, lines.total())),
    ]


STATISTICS = len(text_statistics(""))


def document_statistics(text: Column) -> Column:
    """The statistics of each text, as an array."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the statistics, weights of the random features, and the isotonic curve's points."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        random = np.random.default_rng(7)
        size = statistics.shape[1]
        frequencies = random.normal(0, 1 / np.sqrt(size), (size, FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        inputs = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(inputs @ frequencies + phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def fitted(self, statistics: np.ndarray) -> np.ndarray:
        """The ridge fit's result, before calibration."""
        return self.features(statistics) @ self.weights


def isotonic_curve(places: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to ``good / rows`` by ascending ``places``, as points to join by lines."""
    blocks: list[list[float]] = []  # good, rows, sum of places times rows
    for place, g, n in zip(places, good, rows):
        blocks.append([g, n, place * n])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    found = np.array(blocks)
    return found[:, 2] / found[:, 1], (found[:, 0] + 0.5) / (found[:, 1] + 1)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows (statistics, good) of feature products, and of features times label."""
    size = FEATURES + 1
    upper = np.triu_indices(size)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, labelled = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if len(batch):
                found = model.features(np.stack(batch["statistics"]))
                products += found.T @ found
                labelled += found.T @ batch["good"].to_numpy(float)
        yield pd.DataFrame({"cell": np.arange(len(upper[0]) + size), "value": np.concatenate([products[upper], labelled])})

    parts = rows.mapInPandas(add_up, "cell int, value double")
    # One row for each pair of features.
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()
    products = np.zeros((size, size))
    if len(cells):
        products[upper] = cells[:-size]
        return np.triu(products, 1).T + products, cells[-size:]
    return products, np.zeros(size)


def learn_quality(documents: DataFrame, labels: DataFrame, penalty: float = 1e-4) -> QualityModel:
    """Fit the classifier on all labelled documents.

    ``documents`` has doc_id and statistics (see ``document_statistics``),
    ``labels`` doc_id and quality (0, 1 or null).  The labelled rows are only
    ever summed, so there may be any number of them.
    """
    marked = labels.filter("quality is not null").select("doc_id", (F.col("quality") > 0).cast("int").alias("good"))
    rows = documents.join(marked, "doc_id").select("doc_id", "statistics", "good")
    each = [F.col("statistics")[i] for i in range(STATISTICS)]
    sums = rows.agg(F.count(F.lit(1)), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    none = np.zeros(0)
    if not sums[0]:
        return QualityModel(none, none, none, none, none)
    centre, scale = np.array(sums[1 : 1 + STATISTICS]), np.array(sums[1 + STATISTICS :])
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0), none, none, none)

    calibrating = hash_share(F.concat(F.lit("quality"), F.col("doc_id").cast("string"))) < CALIBRATING
    products, labelled = _normal_equations(rows.filter(~calibrating).select("statistics", "good"), model)
    ridge = penalty * max(1.0, products[-1, -1]) * np.diag([1.0] * FEATURES + [1e-6])
    weights = np.linalg.solve(products + ridge, labelled)
    model = QualityModel(model.centre, model.scale, weights, none, none)

    held = rows.filter(calibrating)
    fitted = _apply(F.col("statistics"), model.fitted)
    steps = held.groupBy(F.round(fitted * STEPS).cast("long").alias("step")).agg(
        F.sum("good").alias("good"), F.count(F.lit(1)).alias("rows")
    )
    found = steps.orderBy("step").toPandas()  # a few hundred rows at most, as the results lie near 0 to 1
    if found.empty:
        return QualityModel(model.centre, model.scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    curve = isotonic_curve(*(found[c].to_numpy(float) for c in ("step", "good", "rows")))
    return QualityModel(model.centre, model.scale, weights, curve[0] / STEPS, curve[1])


def _apply(statistics: Column, function) -> Column:
    @F.pandas_udf("double")
    def result(rows: pd.Series) -> pd.Series:
        return pd.Series(function(np.stack(rows)) if len(rows) else [], dtype="float64")

    return result(statistics)


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a document with these statistics is of good quality."""
    if not len(model.weights):
        return F.lit(0.5)
    return _apply(statistics, lambda rows: np.interp(model.fitted(rows), model.places, model.chances))
