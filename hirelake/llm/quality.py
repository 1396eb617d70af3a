"""Quality of documents from text statistics: plain rules, then gradient-boosted trees.

The trees learn from labelled documents. They are grown here by histogram splits and flattened
into numpy arrays (feature, threshold, children and value of each node), so that all rows go
down a tree together. A feature may be held monotonic: more repeated words, say, can then
never raise a document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

#: Counts of a text, as exact integers.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_digits"]

#: Features of the trees, and the direction in which each may move the score (0: either).
FEATURES = {
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 1,
    "digits_per_word": -1,
    "words_per_line": 0,
}


def count_text(text: str | None) -> tuple[int, ...]:
    """COUNTS of a whole text; all are zero for a null text.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier line, ``n_repeat_words`` the words in three-word windows found twice or more.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    numbers: dict[bytes, int] = {}
    order = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    repeated = np.zeros(n, bool)
    if n > 3:
        pairs = np.unique(order[:-1] * len(numbers) + order[1:], return_inverse=True)[1]
        windows, found = np.unique(pairs[:-1] * len(numbers) + order[2:], return_inverse=True, return_counts=True)[1:]
        twice = found[windows] > 1
        for k in range(3):
            repeated[k : n - 2 + k] |= twice
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
        len(lines),
        len(numbers),
        sum(map(text.count, "0123456789")),
    )


def text_counts(text: str | Column) -> Column:
    """COUNTS of each whole text, as a struct of longs."""
    return F.udf(count_text, ", ".join(f"{c} long" for c in COUNTS))(text)


def features(counts: str | Column) -> Column:
    """The trees' FEATURES from a struct of counts; ratios of texts without words are 0."""
    c = F.col(counts) if isinstance(counts, str) else counts

    def ratio(a: str, b: str) -> Column:
        return F.when(c[b] > 0, c[a] / c[b]).otherwise(0.0)

    values = [
        ratio("word_chars", "n_words"),
        ratio("n_symbols", "n_words"),
        ratio("n_dup_lines", "n_lines"),
        ratio("n_repeat_words", "n_words"),
        ratio("n_distinct_words", "n_words"),
        ratio("n_digits", "n_words"),
        ratio("n_words", "n_lines"),
    ]
    return F.array(*values)


@dataclass(frozen=True)
class Trees:
    """Flattened trees, one row each: an inner node has a feature, a leaf has -1 and a value."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Summed leaf values for a matrix of features, a row for each document."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, left, right, value in zip(
            self.feature, self.threshold, self.left, self.right, self.value
        ):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                below = rows[every, np.maximum(feature[node], 0)] <= threshold[node]
                node = np.where(inner, np.where(below, left[node], right[node]), node)
            total += value[node]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit_trees(
    rows: np.ndarray, good: np.ndarray, directions: list[int],
    n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, least: float = 1.0,
) -> Trees:
    """Boosts trees on the logistic loss. ``directions`` holds 1, -1 or 0 for each feature.

    A split on a constrained feature must order its two sides' values in that direction, and
    everything below it stays on its side of their middle.
    """
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, trees = np.full(len(rows), base), []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = good - chance, chance * (1 - chance)
        nodes: list[list[float]] = []

        def grow(own: np.ndarray, level: int, low: float, high: float) -> int:
            at = len(nodes)
            step = float(np.clip(slope[own].sum() / (bend[own].sum() + least), low, high))
            nodes.append([-1, 0.0, at, at, rate * step])
            best, split = 1e-6, None
            for f, direction in enumerate(directions if level < depth and len(own) > 1 else []):
                size = len(cuts[f]) + 1
                g = np.cumsum(np.bincount(binned[own, f], slope[own], size))
                h = np.cumsum(np.bincount(binned[own, f], bend[own], size))
                g2, h2 = g[-1] - g[:-1], h[-1] - h[:-1]
                a = np.clip(g[:-1] / (h[:-1] + least), low, high)
                b = np.clip(g2 / (h2 + least), low, high)
                gain = a * g[:-1] - a**2 * (h[:-1] + least) / 2 + b * g2 - b**2 * (h2 + least) / 2
                gain -= step * g[-1] - step**2 * (h[-1] + least) / 2
                gain[(direction * (b - a) < 0) | (h[:-1] < least) | (h2 < least)] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, split = gain[k], (f, k, direction, (a[k] + b[k]) / 2)
            if split:
                f, k, direction, middle = split
                below = binned[own, f] <= k
                lows = (low, middle) if direction > 0 else (middle, low) if direction < 0 else (low, low)
                highs = (middle, high) if direction > 0 else (high, middle) if direction < 0 else (high, high)
                left = grow(own[below], level + 1, lows[0], highs[0])
                right = grow(own[~below], level + 1, lows[1], highs[1])
                nodes[at] = [f, cuts[f][k], left, right, 0.0]
            return at

        grow(np.arange(len(rows)), 0, -np.inf, np.inf)
        nodes += [[-1, 0.0, 0, 0, 0.0]] * (2 ** (depth + 1) - 1 - len(nodes))
        trees.append(np.array(nodes))
        total += Trees(0.0, *_flat(trees[-1:])).log_odds(rows)
    return Trees(base, *_flat(trees))


def _flat(trees: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    nodes = np.stack(trees)
    whole = nodes.astype(np.int64)
    return whole[:, :, 0], nodes[:, :, 1], whole[:, :, 2], whole[:, :, 3], nodes[:, :, 4]


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Trees:
    """Fits the trees on documents with a ``quality`` label (1 good, 0 bad).

    At most about ``most`` labelled documents are used, picked by a hash of their id; only their
    features reach the driver. Without labels every document scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select(text_counts("text").alias("c"), "quality")
    found = rows.select(features("c").alias("x"), "quality").toPandas()
    if found.empty:
        nothing = np.zeros((1, 1), np.int64)
        return Trees(0.0, nothing - 1, nothing * 1.0, nothing, nothing, nothing * 1.0)
    return fit_trees(np.stack(found["x"]), found["quality"].to_numpy(float), list(FEATURES.values()))


def quality_score(values: str | Column, trees: Trees) -> Column:
    """Score between 0 and 1 of a column of FEATURES, whole Arrow batches at a time."""
    shared = SparkSession.active().sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(x)) if len(x) else [], dtype=float)

    return score(values)


def with_quality(docs: DataFrame, trees: Trees, at_least: float = 0.5) -> DataFrame:
    """``doc_id``, COUNTS, ``base_failed``, ``score`` and ``kept`` of each document.

    The base rules reject texts of under 50 words and those in which over half of the words are
    repeated; null texts have no words. Documents that pass are kept if the trees score them at
    least ``at_least``. Other columns are left out; repeated rows stay.
    """
    return _judged(docs, trees, at_least).select("row.doc_id", "counts.*", "score", "base_failed", "kept")


def only_kept(docs: DataFrame, trees: Trees, at_least: float = 0.5) -> DataFrame:
    """The rows that ``with_quality`` keeps, with all their own columns and no others."""
    return _judged(docs, trees, at_least).where("kept").select("row.*")


def _judged(docs: DataFrame, trees: Trees, at_least: float) -> DataFrame:
    """The documents' rows, each as one column ``row``, so that no name clashes, and what was found out about them."""
    counted = docs.select(F.struct("*").alias("row"), text_counts("text").alias("counts"))
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    scored = counted.withColumn("score", quality_score(features("counts"), trees))
    scored = scored.withColumn("base_failed", (n_words < 50) | (100 * repeated > 50 * n_words))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= at_least))
