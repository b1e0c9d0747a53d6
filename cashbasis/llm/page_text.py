"""The main text of web pages, found by a recurrent labeller of their text blocks.

A page becomes a sequence of blocks.  Each block is a vector of its hashed
element path, hashed words and a few measures, and a bidirectional LSTM reads
the whole sequence both ways before it says which blocks belong to the article.

The labeller is trained on a bounded sample of the pages themselves.  Pages that
mark their article (``<article>`` or ``<main>``) label their own blocks.  From
each of them further layouts are made up: the article is moved to other
containers, and menus, notices, comments and adverts are put around and inside
it, so that other sites' layouts are recognised too.  Where no page marks
its article, all layouts are made up, from the texts of the pages.

Defined cases: a null or empty page, or one without an article, has empty text;
repeated rows are extracted each; very long pages are read whole.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbasis.llm.page_blocks import Block, page_blocks
from cashbasis.llm.tables import hash_share

PATH, WORDS, HIDDEN = 160, 16, 24
INPUTS = PATH + WORDS + 5

#: Containers that sites put an article in, as element names and class words.
ARTICLE_PATHS = (
    "article", "main", "main article", "div content", "div post", "div post content", "div article body",
    "div entry content", "section story", "div main content", "div main", "section article", "div story body",
)
#: What an article's text may stand in besides paragraphs.
TEXT_PATHS = (
    "ul li", "ol li", "ul li p", "dl dt", "dl dd", "table tr td", "table tbody tr td", "table tr th", "blockquote",
    "blockquote p", "pre", "figure figcaption", "h2", "h3", "div", "section p",
)
#: Blocks of all pages that are labelled together, padding included: bounds a task's memory.
BLOCKS_AT_ONCE = 16_384
#: Containers of everything else.
OTHER_PATHS = (
    "nav ul li", "nav", "header", "header nav", "footer", "aside", "aside p", "aside sidebar", "div sidebar",
    "div sidebar ul li", "div menu", "ul menu li", "div nav", "div navigation", "div header", "div footer", "div ad",
    "div ads", "div advert", "div advertisement", "div banner", "div promo", "div sponsored", "form", "form p",
    "form label", "form button", "button", "div newsletter", "div subscribe", "div cookie", "div cookie notice",
    "div cookie banner p", "div consent", "div notice", "div popup", "div modal", "div comments", "div comments p",
    "div comment", "div comment p", "section comments", "section comments article p", "section comments div comment p",
    "ol comments li p", "ul comment list li", "div respond form", "div related", "div related ul li", "div share",
    "div social", "div breadcrumb", "div breadcrumbs", "div tags", "div widget", "div pagination", "div login",
)
_NOT_ARTICLE = frozenset(
    "nav header footer aside form button sidebar menu ad ads advert advertisement banner promo sponsored newsletter "
    "subscribe cookie consent notice popup modal comments comment respond related share social breadcrumb breadcrumbs "
    "widget pagination".split()
)


@functools.lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH, np.float32)
    for word in path:
        vector[zlib.crc32(word.encode()) % PATH] = 1
    return vector


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for place, (row, block) in enumerate(zip(rows, blocks)):
        row[:PATH] = _path_vector(block.path)
        words = [zlib.crc32(word.encode()) % WORDS for word in block.text.split(" ")]
        row[PATH : PATH + WORDS] = np.bincount(words, minlength=WORDS) / len(words)
        row[-5:] = (
            np.log1p(len(block.text)) / 8,
            min(1.0, block.linked / len(block.text)),
            block.text[-1] in ".!?…",
            place / len(blocks),
            1,
        )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block; ``weights`` holds its arrays by name."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        random = np.random.default_rng(1)
        self.weights = weights or {
            **{f"in{d}": random.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32) for d in "fb"},
            **{f"re{d}": random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32) for d in "fb"},
            "out": random.normal(0, 0.2, 2 * HIDDEN + INPUTS).astype(np.float32),
        }

    def _read(self, inputs: np.ndarray, mask: np.ndarray, way: str, traced: bool) -> tuple[np.ndarray, list]:
        """States after each block (time, page, unit), and, if ``traced``, what the gradient needs."""
        steps, pages, _ = inputs.shape
        gates_in = inputs @ self.weights["in" + way]
        state = memory = np.zeros((pages, HIDDEN), np.float32)
        states, trace = np.zeros((steps, pages, HIDDEN), np.float32), [None] * (steps if traced else 0)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            gates = gates_in[t] + state @ self.weights["re" + way]
            keep, take, show = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            held = keep * memory + take * new
            shown = np.tanh(held)
            here = mask[t][:, None]
            if traced:
                trace[t] = (state, memory, keep, take, show, new, shown)
            state, memory = here * show * shown, here * held  # padding leaves no trace
            states[t] = state
        return states, trace

    def forward(self, inputs: np.ndarray, mask: np.ndarray, traced: bool = True) -> tuple[np.ndarray, np.ndarray, list]:
        """The probability of each block, the output layer's inputs, and both traces."""
        (ahead, one), (back, two) = self._read(inputs, mask, "f", traced), self._read(inputs, mask, "b", traced)
        last = np.concatenate([ahead, back, inputs], axis=2)
        return _sigmoid(last @ self.weights["out"]), last, [one, two]

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by back-propagation through time."""
        found, last, traces = self.forward(inputs, mask)
        error = ((found - labels) * mask / mask.sum()).astype(np.float32)
        result = {"out": np.einsum("tp,tpi->i", error, last)}
        steps = len(inputs)
        for way, trace, part in (("f", traces[0], slice(0, HIDDEN)), ("b", traces[1], slice(HIDDEN, 2 * HIDDEN))):
            above = error[:, :, None] * self.weights["out"][part]
            recurrent = self.weights["re" + way]
            gates = np.zeros((steps, inputs.shape[1], 4 * HIDDEN), np.float32)
            to_state = to_memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            total = np.zeros_like(recurrent)
            for t in range(steps - 1, -1, -1) if way == "f" else range(steps):
                before, memory, keep, take, show, new, shown = trace[t]
                here = mask[t][:, None]
                to_state = (to_state + above[t]) * here
                to_held = to_memory * here + to_state * show * (1 - shown**2)
                gates[t] = np.concatenate(
                    [
                        to_held * memory * keep * (1 - keep),
                        to_held * new * take * (1 - take),
                        to_state * shown * show * (1 - show),
                        to_held * take * (1 - new**2),
                    ],
                    axis=1,
                )
                total += before.T @ gates[t]
                to_state, to_memory = gates[t] @ recurrent.T, to_held * keep
            result["re" + way] = total
            result["in" + way] = np.einsum("tpi,tpg->ig", inputs, gates, optimize=True)
        return result

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over random batches of (block vectors, labels)."""
        random = np.random.default_rng(2)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = [pages[i] for i in random.integers(0, len(pages), batch)]
            inputs, mask = padded([rows for rows, _ in chosen])
            labels = padded([marks[:, None] for _, marks in chosen])[0][:, :, 0]
            for k, g in self.gradients(inputs, mask, labels).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                size = rate * (1 - 0.9 * step / steps) / (1 - 0.9**step)
                self.weights[k] -= size * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: Sequence[np.ndarray], batch: int = 128) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        result: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
        while order:  # pages of like length go together, the longest first
            part = order[-max(1, min(batch, BLOCKS_AT_ONCE // len(pages[order[-1]]))) :]
            del order[-len(part) :]
            found = self.forward(*padded([pages[i] for i in part]), traced=False)[0]
            for column, i in enumerate(part):
                result[i] = found[: len(pages[i]), column] >= 0.5
        return result


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side (time, page, input), and a mask of 1 where there is a block."""
    steps = max(map(len, pages))
    inputs = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages)), np.float32)
    for i, page in enumerate(pages):
        inputs[: len(page), i], mask[: len(page), i] = page, 1
    return inputs, mask


def marked_article(blocks: Sequence[Block]) -> np.ndarray:
    """Which blocks a page's own ``<article>`` or ``<main>`` marks as its text."""
    return np.array(
        [bool({"article", "main"} & set(b.path)) and not _NOT_ARTICLE & set(b.path) for b in blocks], np.float32
    )


def other_layout(
    blocks: Sequence[Block], labels: np.ndarray, texts: Sequence[str], random: np.random.Generator
) -> tuple[list[Block], np.ndarray]:
    """The page's article in another container, with other things around and inside it."""
    home = tuple(ARTICLE_PATHS[random.integers(len(ARTICLE_PATHS))].split())
    outer = ("html", "body", *(("div", "page", "wrapper") if random.random() < 0.5 else ()))

    def others(inside: tuple[str, ...]) -> list[tuple[Block, float]]:
        found = []
        for _ in range(random.integers(0, 4)):
            path = (*outer, *inside, *OTHER_PATHS[random.integers(len(OTHER_PATHS))].split())
            for _ in range(random.integers(1, 5)):
                text = texts[random.integers(len(texts))]
                text = text if random.random() < 0.5 else text[: random.integers(3, 60)]
                found.append((Block(path, text, len(text) * int(random.integers(2))), 0.0))
        return found

    made, kind = others(()), ["p"]
    for block, label in zip(blocks, labels):
        if label:
            if random.random() < 0.1:  # a list, table, quotation or the like begins or goes on
                kind = TEXT_PATHS[random.integers(len(TEXT_PATHS))].split() if random.random() < 0.6 else ["p"]
            text, linked = block.text, block.linked
            if kind != ["p"] and random.random() < 0.5:  # often of short lines, some of them links
                text = text[: random.integers(3, 80)].strip() or text
                linked = len(text) * int(random.random() < 0.15)
            made.append((Block((*outer, *home, *kind), text, linked), 1.0))
            if random.random() < 0.05:
                made += others(home)
    made += (others(home) if random.random() < 0.5 else []) + others(())
    return [b for b, _ in made], np.array([x for _, x in made], np.float32)


def around_article(
    blocks: list[Block], labels: np.ndarray, random: np.random.Generator, size: int = 200
) -> tuple[list[Block], np.ndarray]:
    """The page, or of a longer one ``size`` blocks around one of its article's, so that training stays bounded."""
    start = max(0, min(int(random.choice(np.flatnonzero(labels))) - size // 2, len(blocks) - size))
    return blocks[start : start + size], labels[start : start + size]


def made_up_articles(texts: Sequence[str], count: int, random: np.random.Generator) -> list[tuple[list[Block], np.ndarray]]:
    """Articles of one to twelve of ``texts`` each, with nothing around them."""
    sizes = random.integers(1, 13, count)
    return [
        ([Block(("article", "p"), texts[i], 0) for i in random.integers(0, len(texts), size)], np.ones(size, np.float32))
        for size in sizes
    ]


def learn_labeller(pages: DataFrame, sample: int = 400, steps: int = 500) -> dict[str, np.ndarray]:
    """Train on about ``sample`` pages that mark their article, and three made-up layouts of each.

    They are drawn from all such pages by a hash of their url and id.  If there
    are none, as many made-up articles take their place.
    """

    def draw(some: DataFrame) -> list[list[Block]]:
        share = sample / max(1, some.count())
        drawn = some.filter(hash_share(F.xxhash64("url", "page_id")) < share).select("html").toPandas()["html"]
        return [blocks for blocks in map(page_blocks, drawn) if blocks]

    random = np.random.default_rng(4)
    read = [(blocks, marked_article(blocks)) for blocks in draw(pages.filter(F.col("html").rlike(r"(?i)<(article|main)\b")))]
    marked = [around_article(blocks, labels, random) for blocks, labels in read if labels.any()]
    texts = [block.text for blocks, _ in marked for block in blocks]
    articles = marked
    if not marked:
        texts = [block.text for blocks in draw(pages) for block in blocks] or ["A line of text."]
        articles = made_up_articles(texts, sample, random)
    layouts = [other_layout(*page, texts, random) for page in articles for _ in range(3)]
    labeller = BlockLabeller()
    labeller.train([(block_vectors(blocks), labels) for blocks, labels in marked + layouts], steps)
    return labeller.weights


def main_text(page: Column, weights: dict[str, np.ndarray]) -> Column:
    """The article's blocks of each whole page, joined by line breaks; empty if there are none."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        labeller, found = BlockLabeller(weights), []
        for start in range(0, len(pages), 256):
            blocks = [page_blocks(p) for p in pages.iloc[start : start + 256]]
            chosen = labeller.label([block_vectors(b) for b in blocks])
            found += ["\n".join(b.text for b, x in zip(page, keep) if x) for page, keep in zip(blocks, chosen)]
        return pd.Series(found, dtype=object)

    return extract(page)
