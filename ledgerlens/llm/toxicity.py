"""Toxicity by a classifier chain of linear models on words and word beginnings.

Categories are predicted one after another.  Each model sees, beside the
text, what the earlier ones say; in training those probabilities come from
models fitted without the document at hand, so that a later model learns to
trust an earlier one only as far as it can be trusted on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LETTERS_DIGITS, WHOLE, mix, prefix_hashes

#: Labelled documents that the chain is fitted to: those with the smallest hashes of their ids.
SAMPLE = 8000

#: Features are whole words and their first 4, 5 and 6 bytes, hashed to this many bits.
REACHES, BITS = (WHOLE, 4, 5, 6), 20

#: A model keeps up to ``MOST`` features whose share differs between the classes by ``CLEAR`` standard errors.
MOST, CLEAR = 2048, 3.0

FOLDS = 3


@dataclass
class Link:
    """A category's model: ``weights`` of hashed features and of the earlier categories' log odds."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text column and the row that each belongs to; a feature may repeat."""
    rows, found = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
    salts = mix(np.arange(1, len(REACHES) + 1, dtype=np.uint64))[:, None]
    for first, hashes, counts in prefix_hashes(texts, LETTERS_DIGITS, REACHES):
        found.append((mix(hashes ^ salts) >> np.uint64(64 - BITS)).astype(np.uint32).ravel())
        rows.append(np.tile(np.repeat(np.arange(first, first + len(counts)), counts), len(REACHES)))
    return np.concatenate(rows), np.concatenate(found)


def _indicators(rows: np.ndarray, found: np.ndarray, n: int, wanted: np.ndarray, *more: np.ndarray | float) -> np.ndarray:
    """A row per text: 1 for each of the ``wanted`` features that it has, then the columns ``more``."""
    place = np.full(1 << BITS, -1, np.int32)
    place[wanted] = np.arange(len(wanted))
    at = place[found]
    out = np.zeros((n, len(wanted) + len(more)), np.float32)
    out[rows[at >= 0], at[at >= 0]] = 1
    for i, column in enumerate(more, len(wanted)):
        out[:, i] = column
    return out


def _telling(rows: np.ndarray, found: np.ndarray, truth: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Features whose share of texts differs most clearly between the classes, over the texts to ``use``."""
    on = use[rows]
    n_yes, n_no = (truth & use).sum(), (~truth & use).sum()
    yes = np.bincount(found[on & truth[rows]], minlength=1 << BITS)
    no = np.bincount(found[on & ~truth[rows]], minlength=1 << BITS)
    share = (yes + no + 1) / (n_yes + n_no + 2)
    clear = np.abs(yes / n_yes - no / n_no) / np.sqrt(share * (1 - share) * (1 / n_yes + 1 / n_no))
    best = np.argsort(-clear, kind="stable")[:MOST]
    return best[clear[best] >= CLEAR]


def _descend(x: np.ndarray, truth: np.ndarray, steps: int = 300, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression by accelerated gradient descent."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        v = x.T @ (x @ (v / np.linalg.norm(v)))
    rate = 1 / (0.3 * np.linalg.norm(v) / len(x) + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - truth) / len(x) + ridge * ahead
        before, w = w, (ahead - rate * slope).astype(np.float32)
        ahead = w + i / (i + 3) * (w - before)
    return w


def _fit(category: str, rows: np.ndarray, found: np.ndarray, earlier: np.ndarray, truth: np.ndarray,
         use: np.ndarray) -> Link:
    """One category's model from the texts to ``use``; without both classes there, their share alone."""
    n_yes, n = int((truth & use).sum()), int(use.sum())
    if not 0 < n_yes < n:
        odds = np.log((n_yes + 0.5) / (n - n_yes + 0.5)) if n else -np.inf
        return Link(category, np.empty(0, np.int64), np.empty(0), np.zeros(earlier.shape[1]), float(odds))
    wanted = _telling(rows, found, truth, use)
    number = np.cumsum(use) - 1  # of each text among those to use
    used, k = use[rows], len(wanted)
    x = _indicators(number[rows[used]], found[used], n, wanted, *earlier[use].T, 1.0)
    w = _descend(x, truth[use]).astype(float)
    return Link(category, wanted, w[:k], w[k:-1], float(w[-1]))


def _log_odds(link: Link, rows: np.ndarray, found: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.clip(_indicators(rows, found, len(earlier), link.features) @ link.weights.astype(np.float32)
                   + earlier @ link.earlier + link.bias, -8, 8)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], sample: int = SAMPLE) -> list[Link]:
    """Fit a chain to at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, predicted in
    the order given.  Rows with a null label or id are left out; without any
    labelled document the chain rejects nothing.
    """
    known = labels.select(F.col("doc_id").alias("_id"), *[F.col(c).cast("boolean").alias(f"_{i}")
                                                          for i, c in enumerate(categories)]).dropna()
    chosen = known.orderBy(F.xxhash64("_id"), *known.columns).limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))

    @F.arrow_udf("binary")
    def features(text: pa.Array) -> pa.Array:
        rows, found = features_of(text)
        once = np.unique(rows << BITS | found)  # sorted by row
        cuts = np.searchsorted(once, np.arange(len(text) + 1) << BITS)
        once = (once & ((1 << BITS) - 1)).astype(np.uint32)
        return pa.array([once[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())

    rows = texts.select("_id", *known.columns[1:], features("text").alias("features")).toArrow().sort_by("_id")
    n = len(rows)
    sizes = pc.binary_length(rows["features"]).to_numpy() // 4
    at = np.repeat(np.arange(n, dtype=np.int32), sizes)
    found = np.frombuffer(b"".join(rows["features"].to_pylist()), np.uint32)
    rows = rows.drop_columns("features")  # held once, not twice, while the models are fitted
    fold = mix(rows["_id"].to_numpy().astype(np.uint64)) % np.uint64(FOLDS)
    chain, earlier = [], np.zeros((n, 0))
    for i, category in enumerate(categories):
        truth = rows[f"_{i}"].to_numpy().astype(bool)
        chain.append(_fit(category, at, found, earlier, truth, np.ones(n, bool)))
        if i + 1 < len(categories):
            unseen = np.zeros(n)
            for k in range(FOLDS):
                out = fold == k
                unseen[out] = _log_odds(_fit(category, at, found, earlier, truth, ~out), at, found, earlier)[out]
            earlier = np.column_stack([earlier, unseen])
    return chain


def category_probabilities(text: F.Column, chain: list[Link]) -> F.Column:
    """A struct of each category's probability for whole texts; a null or empty text has no features."""

    @F.arrow_udf(", ".join(f"`{link.category}` double" for link in chain))
    def predict(texts: pa.Array) -> pa.Array:
        # A document counts as one row, however long; some at a time, to bound the indicators.
        parts = []
        for start in range(0, len(texts), 1000):
            part = texts.slice(start, 1000)
            rows, found = features_of(part)
            odds = np.zeros((len(part), 0))
            for link in chain:
                odds = np.column_stack([odds, _log_odds(link, rows, found, odds)])
            parts.append(1 / (1 + np.exp(-odds)))
        values = np.concatenate([*parts, np.zeros((0, len(chain)))])
        return pa.StructArray.from_arrays([pa.array(c) for c in values.T], [link.category for link in chain])

    return predict(text.cast("string"))
