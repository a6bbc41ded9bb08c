"""Language identification by logistic regression on character n-grams.

Texts are counts of hashed runs of one to three characters, weighted by how rare a run is among
all labelled documents. A sparse multinomial model is trained on a bounded sample of them with the
follow-the-regularised-leader rule under an elastic-net penalty. Rows of the sample that training
did not see set the temperature that turns the model's scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BITS = 15
SIZE = 1 << BITS
SAMPLE_PER_LANGUAGE = 600
PIECE = 1 << 20


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs in the whole text, in lower case."""
    total = np.zeros(SIZE)
    for i in range(0, len(text), PIECE):
        codes = np.frombuffer(text[max(0, i - 2):i + PIECE].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        runs = codes + np.uint32(1)
        for n in (1, 2, 3):
            new = runs if i == 0 else runs[3 - n:]
            total += np.bincount((new * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=SIZE)
            if len(runs) < 2:
                break
            runs = runs[:-1] * np.uint32(16777619) + codes[n:] + np.uint32(1)
    return total


def weighted(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur and their values, scaled to length 1."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * rarity[at]
    return at, values / (np.linalg.norm(values) or 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max())
    return e / e.sum()


@dataclass
class LanguageModel:
    """Weights by feature and language, feature rarity, and the temperature of the scores."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; undetermined, with 0, for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        at, values = weighted(ngram_counts(text), self.rarity)
        p = _softmax(values @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, *, epochs: int = 3,
          rate: float = 1.0, smoothing: float = 1.0, lasso: float = 1e-3, ridge: float = 1e-3, seed: int = 0) -> np.ndarray:
    """Weights by follow-the-regularised-leader with per-coordinate rates and L1 and L2 penalties."""
    gradient_sum, square_sum = np.zeros((SIZE, classes)), np.zeros((SIZE, classes))

    def weights(at) -> np.ndarray:
        z = gradient_sum[at]
        scale = (smoothing + np.sqrt(square_sum[at])) / rate + ridge
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / scale

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            at, values = samples[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            step = np.outer(values, error)
            gradient_sum[at] += step - (np.sqrt(square_sum[at] + step**2) - np.sqrt(square_sum[at])) / rate * w
            square_sum[at] += step**2
    return weights(slice(None))


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with which ``scores`` give the labels the highest likelihood."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(labels)), labels]).mean())

    return float(min(np.geomspace(0.05, 20, 200), key=loss))


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(SIZE, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen += ngram_counts(text.as_py()) > 0
            n += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array([-1, *at.tolist()], pa.int32()), pa.array([n, *seen[at].tolist()], pa.int64())], ["feature", "n"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            counts = ngram_counts(text.as_py())
            at = np.flatnonzero(counts)
            rows.append((at.astype("<i4").tobytes(), counts[at].astype("<f4").tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))], ["lang", "at", "counts"])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on ``labelled`` (id, text, lang).

    How rare features are is counted over all rows. The model is fitted on at most
    ``per_language`` rows of each language, chosen by hashes of id and text, with their whole texts; a
    fifth of them only sets the temperature. Repeated rows count once there. Rows with a NULL text or language are ignored.
    Without any rows the model calls every text undetermined.
    """
    rows = labelled.where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    rarity, total = np.ones(SIZE), 0
    for feature, n in rows.select("text").mapInArrow(_document_frequency, "feature int, n bigint").groupBy("feature").agg(F.sum("n")).collect():
        if feature < 0:
            total = n
        else:
            rarity[feature] = n
    rarity = np.log((1 + total) / (1 + np.minimum(rarity, total))) + 1

    # A limit on the hash leaves a few times the wanted rows of each language to be ranked.
    keys = rows.select("id", "lang", "hash", F.xxhash64("id", "hash").alias("order")).distinct()
    limits = keys.groupBy("lang").agg((4 * per_language / F.count(F.lit(1)) * 2.0**64 - 2.0**63).alias("limit"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "id", "hash"))
    chosen = (keys.join(limits, "lang").where(F.col("order") <= F.col("limit")).withColumn("place", place).where(F.col("place") <= per_language)
              .select(F.col("id").alias("chosen_id"), F.col("hash").alias("chosen_hash")).distinct())
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("hash") == F.col("chosen_hash"))
    sample = sorted(tuple(r) for r in rows.join(F.broadcast(chosen), same, "left_semi").dropDuplicates(["id", "lang", "hash"]).select("lang", "text")
                    .mapInArrow(_counts, "lang string, at binary, counts binary").collect())
    languages = sorted({r[0] for r in sample})
    features = []
    for _, at, counts in sample:
        dense = np.zeros(SIZE)
        dense[np.frombuffer(at, "<i4")] = np.frombuffer(counts, "<f4")
        features.append(weighted(dense, rarity))
    labels = np.array([languages.index(r[0]) for r in sample], int)
    aside = np.arange(len(sample)) % 5 == 4
    weights = train([f for f, a in zip(features, aside) if not a], labels[~aside], len(languages)) if languages else np.zeros((SIZE, 0))
    scores = np.array([values @ weights[at] for (at, values), a in zip(features, aside) if a])
    return LanguageModel(languages, rarity, weights, best_temperature(scores, labels[aside]))


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every whole text, learned from the labelled rows where ``learn_from`` holds.

    Returns ``id_col``, ``lang_pred`` (a language of the labelled rows, or ``und`` if the text is
    NULL, has no letter, or there was nothing to learn from) and ``score`` (the probability of that
    language; 0 for ``und``), one row per row of ``docs``. Only the text decides. Other columns
    are not read.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), learn_from.alias("learn"))
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(named.where("learn").select("id", "text", "lang")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return named.select("id", "text").mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, least: float, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text has a language that the labelled rows teach, with a probability of at least ``least``.

    Every row is judged by its own whole text, whatever its id.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled))
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch.column(at)]
            yield batch.filter(pa.array([lang != UNDETERMINED and p >= least for lang, p in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
