"""Quality classifier: gradient-boosted trees over statistics of a text.

Training bins every feature into a histogram and grows trees of fixed depth,
so a tree is a set of flat arrays (node ``i`` has children ``2i+1`` and
``2i+2``) and scoring walks all texts of a slice down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.llm.common import held_out, map_texts
from tabula.llm.words import Texts

# Labelled rows the model is fitted on at most; they are those with the smallest id hashes.
TRAINING_ROWS = 20_000
DEPTH, ROUNDS, BINS, RATE, MIN_WEIGHT = 4, 60, 48, 0.15, 4.0

_CLASSES = {
    "upper": range(65, 91), "digit": range(48, 58), "symbol": b"#*$%&|<>", "shout": b"!?", "stop": b".,;:",
    "quote": b"\"'()[]{}", "wide": range(128, 256), "line": b"\n", "other": b"@=+/\\_~^`-",
}
_FLAGS = {}
for _name, _members in _CLASSES.items():
    _FLAGS[_name] = np.zeros(256, bool)
    _FLAGS[_name][list(_members)] = True


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of features per text: sizes, character classes, word lengths and repetition."""
    t = Texts(texts)
    words, size = np.maximum(t.n_words, 1), np.maximum(t.lengths, 1)
    chars = np.bincount(t.word_doc, t.word_chars, t.n)
    mean = chars / words
    own = np.unique(np.stack([t.word_doc.astype(np.uint64), t.word_hash]), axis=1)[0].astype(np.int64) \
        if len(t.word_doc) else t.word_doc
    twice = np.flatnonzero((t.word_hash[1:] == t.word_hash[:-1]) & (t.word_doc[1:] == t.word_doc[:-1]))
    return np.column_stack([
        np.log1p(t.n_words), mean,
        np.sqrt(np.maximum(np.bincount(t.word_doc, t.word_chars ** 2.0, t.n) / words - mean ** 2, 0)),
        *[t.count_bytes(f) / size for f in _FLAGS.values()],
        np.bincount(own, minlength=t.n) / words,
        np.bincount(t.word_doc[twice], minlength=t.n) / words,
        np.bincount(t.word_doc[t.in_repeated_windows(3)], minlength=t.n) / words,
        np.bincount(t.word_doc[t.in_repeated_windows(8)], minlength=t.n) / words,
        np.bincount(t.repeated_lines[0], minlength=t.n) / (1 + t.count_bytes(_FLAGS["line"])),
    ])


@dataclass(frozen=True)
class Trees:
    """Flat trees: a split feature and threshold per inner node, a value per leaf."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, rows, inner = np.full(len(x), self.start), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on histograms of the features; without both labels the score is constant."""
    prior = (y.sum() + 1) / (len(y) + 2) if len(y) else 0.5
    inner = 2 ** DEPTH - 1
    start = float(np.log(prior / (1 - prior)))
    if len(np.unique(y)) < 2:
        return Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)])
    d, margin = x.shape[1], np.full(len(y), start)
    offset = np.arange(d) * BINS
    trees = []
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        cut = np.full(inner, BINS)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (d * BINS) + offset + binned).ravel()
            g, w = (np.bincount(cell, np.repeat(v, d), count * d * BINS).reshape(count, d, BINS)
                    for v in (gradient, weight))
            gl, wl = np.cumsum(g, 2), np.cumsum(w, 2)
            gr, wr = gl[:, :, -1:] - gl, wl[:, :, -1:] - wl
            gain = gl ** 2 / (wl + 1) + gr ** 2 / (wr + 1)
            gain -= gl[:, :, -1:] ** 2 / (wl[:, :, -1:] + 1)
            gain[(wl < MIN_WEIGHT) | (wr < MIN_WEIGHT)] = -1
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-6):
                f, b = divmod(int(best[k]), BINS)
                if b < len(cuts[f]):
                    feature[first + k], threshold[first + k], cut[first + k] = f, cuts[f][b], b
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        node -= inner
        leaf = RATE * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + 1)
        margin += leaf[node]
        trees.append((feature, threshold, leaf))
    return Trees(start, *(np.stack(part) for part in zip(*trees)))


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
          label: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents outside the held-out fold.

    The sample is fixed by the ids' hashes. Only its statistics reach the
    Spark driver: ``rows`` lines of a few numbers.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
              .groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(rows))
    chosen = docs.select(key, text).join(F.broadcast(sample), key)  # broadcast: bounded by ``rows``
    label_of = {r[key]: r["_label"] for r in sample.collect()}

    def work(texts):
        x = statistics(texts)
        return {"x": pa.array(list(x), pa.list_(pa.float64()))}

    found = map_texts(chosen, work, "x array<double>", key=key, text=text).orderBy(key).limit(2 * rows).collect()
    if not found:
        return fit(np.zeros((0, 1)), np.zeros(0))
    return fit(np.array([r["x"] for r in found]), np.array([float(label_of[r[key]]) for r in found]))


def score_quality(docs: DataFrame, trees: Trees, *, threshold: float = 0.3, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Score every document: ``score`` (probability of good quality) and ``predicted`` (0 or 1).

    Null and empty texts are scored by their statistics like any other text;
    repeated rows get equal scores; an empty table gives an empty result.
    """
    def work(texts):
        score = trees.score(statistics(texts))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, work, "score double, predicted int", key=key, text=text)
