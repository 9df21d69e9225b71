"""Score texts for toxicity without punishing neutral mentions of groups.

A logistic model over words and word beginnings.  For every labelled document
that mentions a group, a counterfactual twin is made by swapping the mention
for another group of the same kind.  The fit penalises any difference between
the twins' scores, so the words for groups carry no weight of their own, however
often they stand beside insults in the labelled texts.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import held_out, map_columns

# Terms for groups of people, by kind; a term is swapped for others of its kind.
IDENTITIES = (
    "women men girls boys transgender nonbinary",
    "woman man girl boy",
    "christian muslim jewish hindu buddhist sikh atheist catholic protestant",
    "christians muslims jews hindus buddhists sikhs atheists catholics protestants",
    "black white asian latino hispanic african european arab indigenous",
    "gay lesbian bisexual heterosexual homosexual queer straight",
    "american mexican chinese indian german french spanish turkish polish russian nigerian",
    "immigrants refugees foreigners citizens natives",
    "blind deaf disabled autistic",
    "old young elderly teenage",
)

SAMPLE = 5_000  # labelled documents used for a fit, at most
BEGINNINGS = (4, 5)  # lengths of the word beginnings that count as features
WORDS = re.compile(r"[^\W\d_]+")


def text_features(words: Iterable[str]) -> set[str]:
    """The words and their beginnings, which end in a star."""
    return set(words).union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    """Weights of features present in a text, and an intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str) -> float:
        """Probability that `text` is toxic, from 0 to 1."""
        found = self.weights.keys() & text_features(set(WORDS.findall(text.lower())))
        total = self.intercept + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def identity_swaps(words: set[str], identities: Sequence[str] = IDENTITIES) -> list[set[str]]:
    """Counterfactual twins of a set of words: each mentioned group swapped for the next one of its kind."""
    twins = []
    for kind in identities:
        terms = kind.split()
        for term in words.intersection(terms):
            other = terms[(terms.index(term) + 1) % len(terms)]
            twins.append(words - {term} | {other})
    return twins


def _choose_features(words: list[tuple[str, ...]], labels: np.ndarray) -> list[str]:
    """The features whose presence differs most between the classes, in standard errors."""
    counts, toxic = Counter(), Counter()
    for features, label in zip(map(text_features, words), labels):
        counts.update(features)
        if label:
            toxic.update(features)
    n1, n = float(labels.sum()), float(len(labels))
    n0 = n - n1

    def difference(f: str) -> float:
        a, b = toxic[f], counts[f] - toxic[f]
        share = (counts[f] + 1) / (n + 2)
        return abs(a / n1 - b / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))

    scored = [(difference(f), f) for f, c in counts.items() if c >= 3]
    return [f for s, f in sorted(scored, key=lambda x: (-x[0], x[1])) if s > 3]


def fit(texts: Sequence[str], labels: Sequence[int], identities: Sequence[str] = IDENTITIES, swap_penalty: float = 10.0,
        ridge: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Fit on labelled texts: logistic loss, ridge, and `swap_penalty` times the squared score change of the twins.

    Without both labels the score is the share of toxic texts, or 0 without texts.
    """
    y = np.asarray(labels, np.float64)
    share = y.mean() if len(y) else 0.0
    if not 0 < share < 1:
        return ToxicityModel({}, float(np.clip(30 * (2 * share - 1), -30, 30)))
    words = [tuple(set(WORDS.findall(t.lower()))) for t in texts]  # tuples take a tenth of the memory of sets
    twins = [(w, t) for w in words for t in identity_swaps(set(w), identities)]
    names = _choose_features(words, y)
    place = {f: i for i, f in enumerate(names)}

    def matrix(rows: Iterable[set[str]], n: int) -> np.ndarray:
        x = np.zeros((n, len(names)), np.float32)
        for i, row in enumerate(rows):
            x[i, [place[f] for f in row if f in place]] = 1
        return x

    x = matrix(map(text_features, words), len(words))
    change = matrix((text_features(a) for a, _ in twins), len(twins)) - matrix((text_features(b) for _, b in twins), len(twins))
    # Both classes weigh the same.
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())).astype(np.float32)
    swap = np.float32(swap_penalty / max(1, len(twins)))
    curved = lambda v: 0.25 * (x.T @ (weight * (x @ v))) + 2 * swap * (change.T @ (change @ v))
    v = np.ones(len(names), np.float32)
    for _ in range(30):  # the greatest curvature sets the length of a safe step
        v = curved(v) / max(1e-12, float(np.linalg.norm(v)))
    length = np.float32(0.5 / (float(np.linalg.norm(v)) + 0.25 + ridge))
    w, b = np.zeros(len(names), np.float32), np.float32(0)
    ahead_w, ahead_b = w, b
    for step in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead_w + ahead_b, -30, 30))) - y.astype(np.float32))
        slope = x.T @ error + np.float32(ridge) * ahead_w + 2 * swap * (change.T @ (change @ ahead_w))
        new_w, new_b = ahead_w - length * slope, ahead_b - length * error.sum()
        momentum = np.float32(step / (step + 3))
        ahead_w, ahead_b = new_w + momentum * (new_w - w), new_b + momentum * (new_b - b)
        w, b = new_w, new_b
    # A score of 0.5 lies between the bulk of the clean and the bulk of the toxic texts, nearer to the clean
    # ones: long toxic texts hold many insults, and a short one may hold a single one.
    logits = x @ w
    b = -(2 * np.quantile(logits[y == 0], 0.995) + np.quantile(logits[y == 1], 0.005)) / 3
    return ToxicityModel({f: float(v) for f, v in zip(names, w) if abs(v) > 1e-6}, float(b))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample: int = SAMPLE) -> ToxicityModel:
    """Fit on up to `sample` labelled documents outside the held-out fold, chosen by a checksum of their ids.

    Of each text only its distinct words leave the executors.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("id", "text", "label")

    def distinct_words(part: pa.RecordBatch) -> pa.RecordBatch:
        words = [" ".join(sorted(set(WORDS.findall((t or "").lower())))) for t in part.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(words, pa.string()), part.column(2)], ["id", "words", "label"])

    kind = rows.schema["id"].dataType.simpleString()
    found = map_columns(rows, distinct_words, f"id {kind}, words string, label int").orderBy("id", "words").collect()
    return fit([r["words"] for r in found], [r["label"] for r in found])


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """`id_col`, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` for every row of `docs`.

    Null and empty texts get the score of a text without any known word.  Repeated
    rows are scored one by one, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t or "") for t in part.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = map_columns(rows, score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with their columns.

    Rows pass through the workers as they are, so that none has to wait in the
    JVM for its score.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def clean(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array([shared.value.score(t.as_py() or "") < threshold for t in part.column(place)], pa.bool_()))

    return map_columns(docs, clean, docs.schema)
