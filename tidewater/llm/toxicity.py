"""Toxicity scores learned from confirmed toxic texts and unlabelled text only.

A missing toxic mark does not prove a text clean, so the classifier is trained
with the non-negative positive-unlabelled risk: the loss of calling unlabelled
texts clean, less the share that hidden toxic texts contribute to it (the class
prior times the same loss on confirmed toxic texts), never counted below zero.
Features are the presence of words and word beginnings, so that inflected and
compounded forms of one stem count together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.worker_memory import releasing
from tidewater.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
REMEMBERED_WORDS = 200_000


def word_features(word: str) -> list[str]:
    """The word itself, closed by a mark, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) > n)]


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features; a text's score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float,
                steps: int = 600, rate: float = 0.05, shrink: float = 1e-5) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled logistic risk; texts are arrays of feature numbers."""
    weights, moment, square = (np.zeros(features + 1) for _ in range(3))

    def flat(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = [len(t) + 1 for t in texts]
        return (np.repeat(np.arange(len(texts)), sizes),
                np.concatenate([np.append(t, features) for t in texts]).astype(np.int64))

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    (rows_p, cols_p), (rows_u, cols_u) = flat(toxic), flat(unlabelled)
    for step in range(1, steps + 1):
        raw_p = np.bincount(rows_p, weights[cols_p])
        raw_u = np.bincount(rows_u, weights[cols_u])
        as_clean = np.logaddexp(0, raw_u).mean() - prior * np.logaddexp(0, raw_p).mean()
        slope_u = np.bincount(cols_u, (sigmoid(raw_u) / len(unlabelled))[rows_u], features + 1)
        clean_p = np.bincount(cols_p, (prior * sigmoid(raw_p) / len(toxic))[rows_p], features + 1)
        toxic_p = np.bincount(cols_p, (prior * (sigmoid(raw_p) - 1) / len(toxic))[rows_p], features + 1)
        slope = toxic_p + slope_u - clean_p if as_clean >= 0 else clean_p - slope_u
        slope[:-1] += shrink * weights[:-1]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", most_texts: int = 20_000, most_features: int = 1000,
                 prior: float | None = None) -> ToxicityModel:
    """Learn from ``docs`` and the rows of ``labels`` given.

    The reviewed texts, at most ``most_texts`` of them chosen by a hash of their
    id, are the unlabelled set: their clean marks aren't read.  Those marked
    toxic are the confirmed examples.  At most ``most_features`` words and word
    beginnings, those most over-represented in confirmed examples, get weights.
    ``prior`` is the share of toxic texts; by
    default that of the confirmed ones.  A document with several labels is toxic
    if one says so.  Without any toxic example every score is 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    reviewed = (labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("doc_id"))
                .agg((F.max(toxic) > 0).alias("confirmed"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
    sample = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
              .join(F.broadcast(reviewed), "doc_id").select("text", "confirmed"))

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, marked = Counter(), Counter()
        texts = toxic_texts = 0
        for batch in batches:
            for body, confirmed in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = {f for w in distinct_words(body.as_py()) for f in word_features(w)}
                seen.update(found)
                texts += 1
                if confirmed:
                    toxic_texts += 1
                    marked.update(found)
        seen[""], marked[""] = texts, toxic_texts
        names = list(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([marked[f] for f in names], pa.int64()),
             pa.array([seen[f] for f in names], pa.int64())], names=["feature", "marked", "seen"])

    counts = sample.mapInArrow(count, "feature string, marked long, seen long").groupBy("feature").agg(
        F.sum("marked").alias("marked"), F.sum("seen").alias("seen")).persist()
    total = counts.where("feature = ''").first()
    if total is None or not total.marked:
        counts.unpersist()
        return ToxicityModel({}, -30.0)
    share = total.marked / total.seen
    excess = (F.col("marked") - share * F.col("seen")) / F.sqrt(share * F.col("seen"))
    chosen = [r.feature for r in counts.where("feature != '' and marked >= 3").withColumn("excess", excess)
              .where("excess > 3").orderBy(F.desc("excess"), "feature").limit(most_features).collect()]
    counts.unpersist()
    numbers = {f: k for k, f in enumerate(chosen)}

    @releasing
    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({numbers[f] for w in distinct_words(body.as_py()) for f in word_features(w) if f in numbers})
                     for body in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["found", "confirmed"])

    rows = sample.mapInArrow(present, "found array<int>, confirmed boolean").collect()
    texts = [np.array(r.found, dtype=np.int64) for r in rows]
    examples = [t for t, r in zip(texts, rows, strict=True) if r.confirmed]
    weights, bias = fit_weights(examples, texts, len(chosen), len(examples) / len(texts) if prior is None else prior)
    return ToxicityModel({f: float(w) for f, w in zip(chosen, weights, strict=True)}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic.

    Null and empty texts get the score of a text without known features.  A
    column named like the new one is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    @releasing
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias, known = shared.value.weights, shared.value.bias, {}
        for texts in batches:
            sums = []
            for body in texts:
                found = set()
                for word in distinct_words(body.as_py()):
                    features = known.get(word)
                    if features is None:
                        features = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if features:
                        found.update(features)
                sums.append(bias + sum(weights[f] for f in sorted(found)))
            if len(known) > REMEMBERED_WORDS:
                known = {}
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

    return docs.withColumn(score, predict(F.col(text)))
