"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed character n-grams.  Document frequencies
come from every training text; the model is fitted on a bounded sample of
them with follow-the-regularised-leader updates under an elastic net, and its
temperature is set on texts kept out of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinark.llm.ngrams import FEATURES, characters, distinct_features, has_letter, hashed, row_sums
from clinark.llm.scan import scan_text

SIZES = (1, 2, 3)
#: Labelled texts that the model is fitted on, shared evenly among the languages.
SAMPLE_ROWS = 2400
PASSES = 4
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
SCALE = 20.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages, document frequencies included
    bias: np.ndarray
    temperature: float


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, and how many texts there are."""

    def count(batches):
        total, n = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for codes, starts in characters(batch.columns[0], True):
                n += len(starts) - 1
                for found in distinct_features(codes, starts, SIZES):
                    total[found] += 1
        total[FEATURES] = n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["feature", "n"])

    rows = texts.mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FEATURES + 1)
    out[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return out[:-1], int(out[-1])


def _vector(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and relative frequencies of one text."""
    starts = np.array([0, len(codes)])
    grams = [f[whole] for f, whole in (hashed(codes, starts, n) for n in SIZES)]
    feature, count = np.unique(np.concatenate(grams), return_counts=True)
    return feature, SCALE * count / max(1, count.sum())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _fit(vectors: list, labels: np.ndarray, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal with per-coordinate rates; the last row is the bias."""
    z, n = np.zeros((2, FEATURES + 1, n_labels))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for k in order.permutation(len(vectors)):
            at, x = vectors[k]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[k]] -= 1
            g = x[:, None] * error
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE
            z[at] += g - step * w
            n[at] += g * g
    w = weights(np.arange(FEATURES + 1))
    return w[:-1], w[-1]


def train_language_model(texts: DataFrame, text: str = "text", lang: str = "lang",
                         sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on labelled texts; None if there are none.

    Rows without text or language are passed over.  The languages are those
    of the table; about ``sample_rows`` texts, chosen by hash and shared among
    the languages, are fitted.
    """
    rows = texts.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = sample_rows / len(counts)
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, share / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30))
    picked = sample.orderBy(F.xxhash64("text", F.lit(3)), "text", "lang").limit(2 * sample_rows).toArrow()
    frequency, total = _document_frequencies(rows.select("text"))
    idf = np.append(np.log((1 + total) / (1 + frequency)) + 1, 1)
    vectors = []
    for codes, starts in characters(picked["text"], True):
        for a, b in zip(starts, starts[1:]):
            at, x = _vector(codes[a:b])
            vectors.append((np.append(at, FEATURES), np.append(x, 1) * idf[np.append(at, FEATURES)]))
    labels = np.array([languages.index(x) for x in picked["lang"].to_pylist()])
    held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
    fit = np.flatnonzero(~held)
    w, bias = _fit([vectors[k] for k in fit], labels[fit], len(languages))
    temperature = 1.0
    if held.any():
        full = np.vstack([w, bias])
        scores = np.array([vectors[k][1] @ full[vectors[k][0]] for k in np.flatnonzero(held)])
        own = labels[held]
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(own)), own] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 81).tolist(), key=loss)
    return LanguageModel(languages, (w * idf[:-1, None] * SCALE).astype(np.float32), bias, temperature)


def identify_language(documents: DataFrame, model: LanguageModel | None, keep: list[str],
                      text: str = "text") -> DataFrame:
    """The ``keep`` columns with lang_pred and score, the chance that it is right.

    The whole text counts.  A NULL text, one without a letter, and any text
    where there is no model get ``und`` and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a fixed number of features

    def build(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        names, scores = [], []
        for codes, starts in characters(column, True):
            if m is None:
                names += [UNKNOWN] * (len(starts) - 1)
                scores.append(np.zeros(len(starts) - 1))
                continue
            total, count = np.zeros((len(starts) - 1, len(m.languages))), np.zeros(len(starts) - 1)
            for size in SIZES:
                feature, whole = hashed(codes, starts, size)
                total += row_sums(m.weights[feature] * whole[:, None], starts)
                count += row_sums(whole, starts)
            chance = _softmax((total / np.maximum(count, 1)[:, None] + m.bias) / m.temperature)
            best, known = chance.argmax(1), has_letter(codes, starts)
            names += [m.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores.append(np.where(known, chance.max(1), 0.0))
        return [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())]

    return scan_text(documents, text, keep, "lang_pred string, score double", build)
