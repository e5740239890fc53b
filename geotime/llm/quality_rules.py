"""Text quality as a sparse ensemble of rules, compiled into Spark column expressions.

Statistics of each whole text are plain Spark columns. On a bounded sample of
labelled documents, small boosted trees split on them; each path from a root to
a node becomes a rule, a conjunction of thresholds. An L1-penalised logistic
regression keeps the few rules that matter, and the score of every document is
the logistic of the weights of the rules it meets, evaluated inside Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import hashed_share
from geotime.llm.language_id import held_out
from geotime.session import written

#: Labelled documents that the rules are fitted on at most, chosen by a hash of their ids.
TRAIN_DOCUMENTS = 20_000

TREES = 30
DEPTH = 3
LEARNING_RATE = 0.3
PENALTY = 0.002

STATISTICS = ("chars", "words", "word_chars", "upper_share", "digit_share", "mark_share", "distinct_share", "line_words")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the STATISTICS of each whole text; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id", F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("_upper"),
        F.length(F.regexp_replace(text, r"[^0-9]+", "")).alias("_digits"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'()-]+", "")).alias("_marks"),
        F.length(F.regexp_replace(text, r"[^\n]+", "")).alias("_breaks"),
        F.explode_outer(F.array(F.split(text, r"\s+"))).alias("_words"))
    sized = counted.select("*", F.size("_words").alias("words"), F.size(F.array_distinct("_words")).alias("_distinct"))
    chars = F.greatest(F.col("chars"), F.lit(1))
    return sized.select(
        "doc_id", F.col("chars").cast("double").alias("chars"), F.col("words").cast("double").alias("words"),
        (F.col("chars") / F.col("words")).alias("word_chars"), (F.col("_upper") / chars).alias("upper_share"),
        (F.col("_digits") / chars).alias("digit_share"), (F.col("_marks") / chars).alias("mark_share"),
        # Vocabulary grows more slowly than text, so the share is taken against a power of the length.
        (F.col("_distinct") / F.pow(F.col("words"), F.lit(0.8))).alias("distinct_share"),
        (F.col("words") / (F.col("_breaks") + 1)).alias("line_words"))


@dataclass(frozen=True)
class Rule:
    """All of ``conditions`` hold: (statistic, is above, threshold)."""

    conditions: tuple[tuple[int, bool, float], ...]

    def matches(self, x: np.ndarray) -> np.ndarray:
        met = np.ones(len(x), bool)
        for column, above, threshold in self.conditions:
            met &= (x[:, column] > threshold) == above
        return met

    def column(self) -> Column:
        met = F.lit(True)
        for column, above, threshold in self.conditions:
            value = F.col(STATISTICS[column])
            met = met & (value > threshold if above else value <= threshold)
        return met


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Probability of label 1 from the statistics columns."""
        total = F.lit(float(self.intercept))
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(rule.column(), float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _paths(x: np.ndarray, residual: np.ndarray, rows: np.ndarray, path: tuple, found: list, out: np.ndarray) -> None:
    """Grow one regression tree; add each node's path to ``found`` and its mean to ``out``."""
    if path:
        found.append(Rule(path))
    out[rows] = residual[rows].mean()
    if len(path) == DEPTH or len(rows) < 40:
        return
    best, y = (1e-9, 0, 0.0), residual[rows]
    for column in range(x.shape[1]):
        values = x[rows, column]
        for threshold in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 49))):
            above = values > threshold
            n = int(above.sum())
            if 10 <= n <= len(rows) - 10:
                gain = y[above].sum() ** 2 / n + y[~above].sum() ** 2 / (len(rows) - n) - y.sum() ** 2 / len(rows)
                best = max(best, (gain, column, float(threshold)))
    gain, column, threshold = best
    if gain > 1e-6:
        above = x[rows, column] > threshold
        _paths(x, residual, rows[above], (*path, (column, True, threshold)), found, out)
        _paths(x, residual, rows[~above], (*path, (column, False, threshold)), found, out)


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 7) -> RuleEnsemble:
    """Boosted trees give the rules, an L1-penalised logistic fit their weights."""
    rate = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    start = float(np.log(rate / (1 - rate)))
    if len(np.unique(y)) < 2:
        return RuleEnsemble(start, (), ())
    rng = np.random.default_rng(seed)
    margin, found = np.full(len(y), start), []
    for _ in range(TREES):
        rows = np.sort(rng.choice(len(y), min(len(y), 4_000), replace=False))
        step, own = np.zeros(len(rows)), []
        _paths(x[rows], (y - _sigmoid(margin))[rows], np.arange(len(rows)), (), own, step)
        found += own
        for rule in own:
            if len(rule.conditions) == DEPTH or rule.conditions not in {r.conditions[:-1] for r in own}:
                inside = rule.matches(x[rows])
                margin[rule.matches(x)] += LEARNING_RATE * 4 * step[inside].mean()
    rules = list(dict.fromkeys(found))
    z = np.stack([rule.matches(x) for rule in rules], 1).astype(np.float64)
    keep = np.unique(z, axis=1, return_index=True)[1]
    rules, z = [rules[i] for i in keep], z[:, keep]
    # Accelerated proximal gradient; the intercept is not penalised.
    step = 4 / (np.linalg.norm(z, 2) ** 2 / len(y) + 1)
    weights, bias = np.zeros(z.shape[1]), start
    ahead, ahead_bias, t = weights, bias, 1.0
    for _ in range(600):
        error = _sigmoid(z @ ahead + ahead_bias) - y
        moved = ahead - step * (z.T @ error) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        new_bias = ahead_bias - step * error.mean()
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / after * (new - weights), new_bias + (t - 1) / after * (new_bias - bias)
        weights, bias, t = new, new_bias, after
    used = np.flatnonzero(weights)
    return RuleEnsemble(float(bias), tuple(rules[i] for i in used), tuple(float(weights[i]) for i in used))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones.

    ``labels`` has doc_id and quality (0 or 1); a document with several labels
    takes the largest. Returns doc_id, held_out (not learnt from), score and
    predicted (1 from a score of 0.5).
    """
    statistics = written(text_statistics(docs.select("doc_id", "text")), "text-statistics")
    marked = (labels.where("doc_id is not null and quality is not null").where(~held_out(3, 1))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    # Spark sends the first rows of every partition to the driver: a share by hash bounds them all together.
    labelled = statistics.join(marked, "doc_id").where(hashed_share(F.col("doc_id"), 2 * TRAIN_DOCUMENTS / max(marked.count(), 1)))
    sample = (labelled.orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(TRAIN_DOCUMENTS)
              .select(*STATISTICS, "quality").toPandas())
    rules = fit_rules(sample[list(STATISTICS)].to_numpy(float), sample["quality"].to_numpy(float))
    return (statistics.select("doc_id", held_out(3, 1).alias("held_out"), rules.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
