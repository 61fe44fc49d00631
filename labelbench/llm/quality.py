"""Text quality by a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from labelbench.llm.staging import if_small, stage
from labelbench.llm.text_arrays import shingles, text_chunks, utf8, words

#: Most labelled texts that a model is fitted on; those with the smallest hash of their id are taken.
FITTED_ON = 20_000
TREES, DEPTH, TREE_ROWS = 60, 3, 3_000
PENALTY = 0.002

STATISTICS = ("word_count", "word_bytes", "line_words", "capitals", "digits", "marks", "bars", "marked_words",
              "different_words", "repeated_words", "most_used_word", "repeated_shingles", "repeated_lines")

_CLASS = np.zeros((5, 256), bool)
_CLASS[0, 65:91] = True
_CLASS[1, 48:58] = True
_CLASS[2, [*range(33, 44), 47, *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_CLASS[3, 124] = True
_CLASS[4, 10] = True


def _share(total: np.ndarray, of: np.ndarray) -> np.ndarray:
    return total / np.maximum(of, 1)


def _repeated(values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: how many values, how many different ones, and uses of the most frequent."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    most = np.zeros(n, np.int64)
    if not len(values):
        return most, most, most
    new = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])])
    np.maximum.at(most, rows[new], np.diff(np.r_[new, len(values)]))
    return np.bincount(rows, minlength=n), np.bincount(rows[new], minlength=n), most


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        n = batch.num_rows
        data, offsets = utf8(batch.column("text"))
        size = np.diff(offsets)
        sums = [np.r_[0, np.cumsum(c[data])] for c in _CLASS]
        capitals, digits, marks, bars, breaks = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
        hashes, rows = words(data, offsets)
        count, different, most = _repeated(hashes, rows, n)
        again = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=n)
        runs = np.bincount(shingles(hashes, rows, 3)[1], minlength=n)
        # A word that ends in a mark: its last byte is one and white space or the end follows.
        last = np.r_[data[1:] <= 32, True] if len(data) else np.zeros(0, bool)
        marked = np.r_[0, np.cumsum(_CLASS[2][data] & last)]
        lines = [t.split("\n") for t in batch.column("text").fill_null("").to_pylist()]
        values = (count, _share(size, count), _share(count, breaks + 1), _share(capitals, size), _share(digits, size),
                  _share(marks, size), _share(bars, count), _share(marked[offsets[1:]] - marked[offsets[:-1]], count),
                  _share(different, count), _share(again, count), _share(most, count),
                  1 - _share(runs, np.maximum(count - 2, 1)), np.array([1 - len(set(x)) / len(x) for x in lines]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v.astype(np.float64)) for v in values)],
                                         ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and STATISTICS of every whole text; null counts as empty, whose statistics are 0."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)))


Rule = tuple[tuple[int, bool, float], ...]


def tree_rules(x: np.ndarray, y: np.ndarray, random: np.random.Generator) -> set[Rule]:
    """Every path of one tree, grown on random rows and statistics, as (statistic, above, threshold) conditions."""
    found: set[Rule] = set()

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            found.add(path)
        if len(path) == DEPTH or len(rows) < 20 or y[rows].min() == y[rows].max():
            return
        best = (1e-6, -1, 0.0)
        for k in random.choice(x.shape[1], 5, replace=False):
            v = x[rows, k]
            order = np.argsort(v, kind="stable")
            v, good = v[order], np.cumsum(y[rows][order])
            at = np.flatnonzero(v[1:] > v[:-1])
            at = at[(at >= 4) & (at < len(v) - 5)]
            if len(at):
                left, n = at + 1, len(v)
                p, q, all_ = good[at] / left, (good[-1] - good[at]) / (n - left), good[-1] / n
                gain = all_ * (1 - all_) - (left * p * (1 - p) + (n - left) * q * (1 - q)) / n
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    best = (gain[i], int(k), float((v[at[i]] + v[at[i] + 1]) / 2))
        if best[1] >= 0:
            above = x[rows, best[1]] > best[2]
            for side in (True, False):
                grow(rows[above == side], (*path, (best[1], side, best[2])))

    grow(random.choice(len(x), min(len(x), TREE_ROWS)), ())
    return found


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model with an L1 penalty (accelerated proximal gradient)."""
    x = np.c_[np.ones(len(x)), x]
    rate = 4 * len(x) / max(1e-9, np.linalg.norm(x.T @ x, 2))
    w = ahead = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        w, ahead = new, new + (before - 1) / t * (new - w)
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 1) -> tuple[float, list[tuple[float, Rule]]]:
    """An intercept and the rules that keep a weight."""
    prior = (y.sum() + 1) / (len(y) + 2)
    if not len(y) or y.min() == y.max():
        return float(np.log(prior / (1 - prior))), []
    random = np.random.default_rng(seed)
    rules = sorted(set().union(*(tree_rules(x, y, random) for _ in range(TREES))))
    holds = np.ones((len(x), len(rules)))
    for i, rule in enumerate(rules):
        for k, above, threshold in rule:
            holds[:, i] *= (x[:, k] > threshold) == above
    intercept, weights = lasso_logistic(holds, y)
    return intercept, [(float(w), r) for w, r in zip(weights, rules, strict=True) if abs(w) > 1e-3]


def rule_score(intercept: float, rules: list[tuple[float, Rule]]) -> Column:
    """The model as a Spark expression over STATISTICS, from 0 to 1."""
    def condition(k: int, above: bool, threshold: float) -> Column:
        return F.col(STATISTICS[k]) > threshold if above else F.col(STATISTICS[k]) <= threshold

    terms = [F.when(reduce(Column.__and__, (condition(*c) for c in rule)), w).otherwise(0.0) for w, rule in rules]
    total = reduce(Column.__add__, terms, F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """``doc_id, score`` for every document: how likely its label is 1.

    ``labels`` holds ``doc_id`` and a 0/1 label of the documents to learn
    from; null labels are ignored.  Trees over text statistics are cut into
    rules, each a path of conditions; a lasso logistic model keeps the few
    that matter.  At most FITTED_ON labelled texts are used.  Without labels
    every score is 0.5.
    """
    measured = stage(text_statistics(docs, doc_id, text), "statistics")
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_ON))
    sample = measured.join(if_small(stage(known, "labels")), "doc_id").select("label", *STATISTICS).collect()
    values = np.array([tuple(r) for r in sorted(sample)], np.float64).reshape(-1, len(STATISTICS) + 1)
    return measured.select("doc_id", rule_score(*fit_rules(values[:, 1:], values[:, 0])).alias("score"))
