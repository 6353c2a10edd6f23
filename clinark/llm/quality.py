"""Quality classification with naive Bayes support vectors.

A text is the set of its hashed character n-grams and of the forms of its word
triples (which of the three are equal), each scaled by the log ratio of its
frequencies in good and bad texts; a linear model with hinge loss is fitted on
these by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.llm.ngrams import FEATURES as CHARACTER_FEATURES
from clinark.llm.ngrams import characters, distinct_features
from clinark.llm.scan import scan_text
from clinark.llm.words import SPACED, slices, word_hashes

SIZES = (1, 2, 3)
#: Labelled texts of each class that the classifier (ratios, margins, scale) is fitted on.
CLASS_ROWS = 2000
COST = 1.0
PASSES = 20
GOOD = 0.7


#: One more for each form of a word triple: all equal, the first two, the outer, the last two, none.
FEATURES = CHARACTER_FEATURES + 5


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """The features of each text, in order."""
    for (codes, starts), (_, text, offsets) in zip(characters(column, False), slices(column)):
        words, bounds = word_hashes(text, offsets, SPACED)
        first, middle, last = words[:-2], words[1:-1], words[2:]
        form = np.select([(first == middle) & (middle == last), first == middle, first == last, middle == last], range(4), 4)
        for grams, a, b in zip(distinct_features(codes, starts, SIZES), bounds, bounds[1:]):
            yield np.append(grams, CHARACTER_FEATURES + np.unique(form[a:max(a, b - 2)])).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    shift: float


def _dual_descent(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hinge loss with an L2 penalty; every row is scaled to length 1 and the last weight is the bias."""
    w, alpha = np.zeros(FEATURES + 1), np.zeros(len(rows))
    cost = COST * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    order = np.random.default_rng(7)
    values = [np.append(ratio[r], 1.0) / np.sqrt((ratio[r] ** 2).sum() + 1) for r in rows]
    places = [np.append(r, FEATURES) for r in rows]
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            at, x = places[k], values[k]
            new = min(max(alpha[k] - (y[k] * (x @ w[at]) - 1), 0), cost[k])
            w[at] += (new - alpha[k]) * y[k] * x
            alpha[k] = new
    return w


def _margins(rows: list[np.ndarray], ratio: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.array([(ratio[r] @ w[r] + w[-1]) / np.sqrt((ratio[r] ** 2).sum() + 1) for r in rows])


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into chances of the good class."""
    a, b = 1.0, 0.0
    target = np.where(y > 0, ((y > 0).sum() + 1) / ((y > 0).sum() + 2), 1 / ((y < 0).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * margin + b)))
        x, r = np.stack([margin, np.ones_like(margin)]), p - target
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ r + 1e-3 * np.array([a, b]))
        a, b = a - step[0], b - step[1]
    return float(a), float(b)


def train_quality_model(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        quality: str = "quality", class_rows: int = CLASS_ROWS) -> tuple[QualityModel, np.ndarray] | None:
    """Fit on up to ``class_rows`` labelled documents of each class, chosen by hash of their ids.

    Returns the model and the n-gram ratios; None unless both classes occur.
    Rows without an id or a label of 0 or 1 are passed over.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(quality).cast("int").alias("good")).dropna()
    order = F.xxhash64("id", F.lit(5))
    total = known.agg(*[F.count_if(F.col("good") == k) for k in (0, 1)]).first()
    parts = [known.where(F.col("good") == k).orderBy(order, "id").limit(class_rows) for k in (0, 1)]
    sample = F.broadcast(parts[0].union(parts[1]))  # two times class_rows ids at most
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sample, "id")

    def build(column: pa.Array) -> list[pa.Array]:
        return [pa.array(list(_features(column)), pa.list_(pa.int32()))]

    table = scan_text(texts, "text", ["id", "good"], "features array<int>", build).toArrow().sort_by("id")
    y = np.where(table["good"].to_numpy() == 1, 1, -1) if table.num_rows else np.empty(0)
    if len(set(y.tolist())) < 2:
        return None
    rows = [np.asarray(x.values) for x in table["features"]]
    counts = np.ones((2, FEATURES))
    for r, good in zip(rows, y):
        counts[int(good > 0), r] += 1
    ratio = np.log(counts[1] / ((y > 0).sum() + 2)) - np.log(counts[0] / ((y < 0).sum() + 2))
    held = np.arange(len(rows)) % 5 == 0 if len(rows) >= 100 else np.zeros(len(rows), bool)
    fit = np.flatnonzero(~held) if len(set(y[~held].tolist())) == 2 else np.arange(len(rows))
    w = _dual_descent([rows[k] for k in fit], ratio, y[fit])
    check = np.flatnonzero(held) if len(set(y[held].tolist())) == 2 else fit
    slope, shift = _logistic(_margins([rows[k] for k in check], ratio, w), y[check])
    # The sample is balanced; chances are those of the labelled documents at large.
    shift += np.log(total[1] / total[0]) - np.log((y > 0).sum() / (y < 0).sum())
    return QualityModel(w, slope, float(shift)), ratio


def score_quality(documents: DataFrame, trained: tuple[QualityModel, np.ndarray] | None, keep: list[str],
                  text: str = "text") -> DataFrame:
    """The ``keep`` columns with score (chance that the text is good) and predicted (1 from 0.7 on, else 0).

    The whole text counts; NULL and empty texts are scored by the model's
    bias.  Without a model every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trained)  # a fixed number of features

    def build(column: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            scores = [0.5] * len(column)
        else:
            model, ratio = shared.value
            margin = np.array([_margins([r], ratio, model.weights)[0] for r in _features(column)])
            scores = (1 / (1 + np.exp(-(model.slope * margin + model.shift)))).tolist()
        return [pa.array(scores, pa.float64()), pa.array([int(s >= GOOD) for s in scores], pa.int32())]

    return scan_text(documents, text, keep, "score double, predicted int", build)
