"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics of every whole text (symbols, capitals, repeated words and lines and
so on) are binned, and boosted trees of a fixed depth are grown on them for the
logistic loss.  The fitted trees are flattened into arrays, through which all
documents of a batch walk level by level in numpy.

Training rows are bounded by ``SAMPLE_ROWS``, taken in the order of a hash; the
driver gets their statistics, not their texts.

Defined results: null text counts as empty and gets a score too; rows without
a label are not learned; without both labels every score is the share of 1s,
or 0.5 without any label; repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import first_by_hash

SAMPLE_ROWS = 20_000
TREES = 120
DEPTH = 4
BINS = 64
RATE = 0.1
MIN_ROWS = 10
SHRINK = 1.0

LOWER, UPPER, DIGIT = slice(97, 123), slice(65, 91), slice(48, 58)
SENTENCE, SYMBOLS = list(b".,;:?'\"-()"), list(b"#$%&*+/<=>@[\\]^_`{|}~!")
STATISTICS = ("words", "word_length", "distinct_words", "repeated_neighbours", "top_word", "lines", "line_length", "distinct_lines", "short_lines",
              "lower", "upper", "digits", "sentence_marks", "symbols", "top_symbol", "exclamations", "bars", "beyond_ascii", "capital_words")


def statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``, mostly as shares."""
    data = (text or "").encode()
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    counts = Counter(words)
    lengths = [len(x) for x in lines]
    return [
        np.log1p(len(words)), size / n, len(counts) / n, sum(map(eq, words, words[1:])) / n, max(counts.values(), default=0) / n,
        np.log1p(len(lines)), np.log1p(size / len(lines)), len(set(lines)) / len(lines), sum(x < 20 for x in lengths) / len(lines),
        bytes_of[LOWER].sum() / size, bytes_of[UPPER].sum() / size, bytes_of[DIGIT].sum() / size, bytes_of[SENTENCE].sum() / size,
        bytes_of[SYMBOLS].sum() / size, bytes_of[SYMBOLS].max() / size, bytes_of[33] / n, bytes_of[124] / n, bytes_of[128:].sum() / size,
        bytes_of[UPPER].sum() / n,
    ]


class BoostedTrees:
    """Trees as arrays: tree t tests feature[t, i] > threshold[t, i] at node i and goes on to 2i+1 or 2i+2."""

    def __init__(self, start: float):
        self.start = start
        self.feature, self.threshold = np.zeros((0, 2**DEPTH - 1), int), np.zeros((0, 2**DEPTH - 1))
        self.leaves = np.zeros((0, 2**DEPTH))

    def fit(self, x: np.ndarray, y: np.ndarray, trees: int = TREES) -> BoostedTrees:
        rows, columns = x.shape
        edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(columns)]
        binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], 1)
        value = np.full(rows, self.start)
        features, thresholds, leaves = [], [], []
        for _ in range(trees):
            p = 1 / (1 + np.exp(-value))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(rows, int)
            feature, threshold = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
            for level in range(DEPTH):
                first, width = 2**level - 1, 2**level
                best = np.zeros(width)
                for j in range(columns):
                    at = (node - first) * BINS + binned[:, j]
                    g, h, n = (np.bincount(at, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, curve, None))
                    left, right = (g, h, n), tuple(s[:, -1:] - s for s in (g, h, n))
                    gain = left[0]**2 / (left[1] + SHRINK) + right[0]**2 / (right[1] + SHRINK) - g[:, -1:]**2 / (h[:, -1:] + SHRINK)
                    gain[(left[2] < MIN_ROWS) | (right[2] < MIN_ROWS)] = 0
                    cut = gain[:, :len(edges[j])].argmax(1)
                    gained = gain[np.arange(width), cut]
                    for i in np.nonzero(gained > best + 1e-9)[0]:
                        best[i], feature[first + i], threshold[first + i] = gained[i], j, edges[j][cut[i]]
                node = 2 * node + 1 + (x[np.arange(rows), feature[node]] > threshold[node])
            leaf = node - (2**DEPTH - 1)
            out = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + SHRINK)
            value += out[leaf]
            features.append(feature), thresholds.append(threshold), leaves.append(out)
        self.feature, self.threshold, self.leaves = np.array(features), np.array(thresholds), np.array(leaves)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        value, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaves in zip(self.feature, self.threshold, self.leaves):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            value += leaves[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-value))


def fit_trees(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learns from documents (doc_id, text) and their labels (doc_id, label), 0 or 1."""
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    labelled = labels.where("label IS NOT NULL").select(F.xxhash64("doc_id").alias("key"), "doc_id", "label")
    # At most ``rows`` ids and labels, so they go to the texts.
    sample = F.broadcast(first_by_hash(labelled, "key", rows).drop("key"))
    found = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", F.pandas_udf(measured, "array<double>")("text").alias("x"), "label").toPandas()
    found = found.sort_values(["doc_id", "label"])
    share = (found.label.sum() + 0.5) / (len(found) + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    return model.fit(np.stack(found.x), found.label.to_numpy(float)) if found.label.nunique() == 2 else model


def quality_score(docs: DataFrame, model: BoostedTrees) -> Column:
    """Score of the column ``text`` from 0 to 1."""
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict(np.array([statistics(t) for t in texts])))

    return F.pandas_udf(scores, "double")("text")
