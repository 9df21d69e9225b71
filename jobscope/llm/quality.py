"""Score text quality with a sparse ensemble of readable rules.

Small decision trees over text statistics propose rules: each path from a
root to a node is a conjunction of limits.  A logistic regression with a lasso
penalty keeps the few rules that matter.  The kept rules become one Spark
column expression over the statistics of each text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import held_out, map_columns

SAMPLE = 10_000  # labelled documents used for a fit, at most
TREES, DEPTH = 40, 3
LASSO = 5e-4

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, limit), all of which hold


# Characters whose share of a text is a statistic.
CHARACTERS = {
    "symbols": b"#$%&*+=<>@^~_{}[]\\",
    "bars": b"|",
    "shouts": b"!?",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "lines": b"\n",
}
STATISTICS = ("log_length", *CHARACTERS, "word_length", "repeated_words")


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of :data:`STATISTICS` for one text; all 0 for a null or empty text."""
    if not text:
        return (0.0,) * len(STATISTICS)
    data, words, length = text.encode("utf-8", "replace"), text.split(" "), len(text)
    shares = ((len(data) - len(data.translate(None, c))) / length for c in CHARACTERS.values())
    return (math.log1p(length), *shares, length / len(words), 1 - len(set(words)) / len(words))


def measure(docs: DataFrame, text_col: str, *others: str) -> DataFrame:
    """The columns `others` of `docs` and a column for each of the text's statistics."""
    rows = docs.select(*others, text_col)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def statistics(part: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*map(text_statistics, part.column(len(others)).to_pylist()))
        return pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(c, pa.float64()) for c in columns)],
                                          [*others, *STATISTICS])

    return map_columns(rows, statistics, f"{kinds}, " + ", ".join(f"{n} double" for n in STATISTICS))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept of a logistic score."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def column(self) -> Column:
        """The score from 0 to 1, as an expression over the columns of :func:`text_statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, above, limit in rule:
                holds = holds & ((F.col(name) > limit) if above else (F.col(name) <= limit))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, y: np.ndarray, rows: np.ndarray, rng: np.random.Generator, depth: int, path: tuple,
          found: list[tuple]) -> None:
    """Split `rows` where the squared error falls most, and record the path to every node."""
    best = (1e-9, None, None)
    mean = y[rows].mean()
    if depth and 0 < mean < 1 and len(rows) >= 10:
        for j in rng.choice(x.shape[1], max(1, x.shape[1] // 2), replace=False):
            values = x[rows, j]
            for limit in np.unique(np.quantile(values, np.linspace(0.02, 0.98, 33))):
                left = values <= limit
                n = left.sum()
                if 4 <= n <= len(rows) - 4:
                    a, b = y[rows[left]].mean(), y[rows[~left]].mean()
                    gain = n * (a - mean) ** 2 + (len(rows) - n) * (b - mean) ** 2
                    if gain > best[0]:
                        best = (gain, int(j), float(limit))
    if best[1] is not None:
        _, j, limit = best
        left = x[rows, j] <= limit
        for above, part in ((False, rows[left]), (True, rows[~left])):
            found.append((*path, (j, above, limit)))
            _grow(x, y, part, rng, depth - 1, found[-1], found)


def _holds(x: np.ndarray, rule: tuple) -> np.ndarray:
    out = np.ones(len(x), bool)
    for j, above, limit in rule:
        out &= (x[:, j] > limit) == above
    return out


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO,
              steps: int = 600, seed: int = 5) -> RuleEnsemble:
    """Propose rules with `trees` small trees on random halves of the rows, then weigh them with a lasso.

    Without both labels the score is the share of label 1, or 0.5 without rows.
    """
    share = float(y.mean()) if len(y) else 0.5
    if not 0 < share < 1:
        return RuleEnsemble((), float(np.clip(30 * (2 * share - 1), -30, 30)))
    rng, paths = np.random.default_rng(seed), []
    for _ in range(trees):
        _grow(x, y, rng.choice(len(x), min(len(x), max(200, len(x) // 2)), replace=False), rng, depth, (), paths)
    distinct = {}
    for path in paths:  # rules that hold for the same rows are one rule; the shortest stays
        holds = _holds(x, path)
        key = holds.tobytes()
        if 0 < holds.mean() < 1 and (key not in distinct or len(path) < len(distinct[key])):
            distinct[key] = path
    rules = list(distinct.values())
    if not rules:
        return RuleEnsemble((), float(np.log(share / (1 - share))))
    z = np.stack([_holds(x, r) for r in rules], axis=1).astype(np.float32)
    center = z.mean(axis=0)
    z -= center
    w, b = np.zeros(len(rules), np.float32), np.float32(np.log(share / (1 - share)))
    ahead, ahead_b = w, b
    v = np.ones(len(rules), np.float32)
    for _ in range(30):
        v = z.T @ (z @ v) / len(z)
        size = float(np.linalg.norm(v))
        v /= max(size, 1e-12)
    length = np.float32(1 / (0.25 * size + 0.25))
    for step in range(steps):
        error = (1 / (1 + np.exp(-(z @ ahead + ahead_b))) - y.astype(np.float32)) / len(y)
        moved = ahead - length * (z.T @ error)
        new = np.sign(moved) * np.maximum(np.abs(moved) - length * np.float32(lasso), 0)
        new_b = ahead_b - length * error.sum()
        momentum = np.float32(step / (step + 3))
        ahead, ahead_b = new + momentum * (new - w), new_b + momentum * (new_b - b)
        w, b = new, new_b
    kept = [(tuple((names[j], above, limit) for j, above, limit in rule), float(weight))
            for rule, weight in zip(rules, w) if abs(weight) > 1e-4]
    return RuleEnsemble(tuple(kept), float(b - center @ w))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample: int = SAMPLE) -> RuleEnsemble:
    """Fit on up to `sample` labelled documents outside the held-out fold, chosen by a checksum of their ids.

    Only their statistics leave the executors.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_label").limit(sample))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = measure(texts, "_text", "_id", "_label").orderBy("_id", *STATISTICS).toPandas()
    return fit_rules(rows[list(STATISTICS)].to_numpy(np.float64), rows["_label"].to_numpy(np.float64), list(STATISTICS))


def score_documents(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """`id_col`, ``score`` (0 to 1, higher is likelier good) and ``predicted`` for every row of `docs`.

    A null text counts as empty.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return (measure(texts, "_text", "_id").select("_id", model.column().alias("score"))
            .select(F.col("_id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
