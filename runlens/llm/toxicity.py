"""Toxic texts by a chain of linear classifiers.

The categories of the label table are predicted one after the other.  Each
classifier sees which words and word beginnings a text has, and the probabilities
that the earlier classifiers gave it.  While training, those probabilities come
from models that did not see the text (out of fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from runlens.llm.arrow_text import chunks, distinct, run_hashes, text_buffer, word_bounds, word_hashes

#: Word hashes are folded to this many features.
HASHED = 1 << 22
#: Letters (bytes) of a word beginning.
BEGINNING = 5
#: Features a classifier may use, those most unevenly spread over its two classes.
USED = 6_000
FOLDS = 5


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct features of runs of texts, as (text within the run, feature), and the runs' sizes in turn."""
    data, offsets = text_buffer(column)
    for low, high in chunks(offsets):
        own = offsets[low:high + 1] - offsets[low]
        raw = data[offsets[low]:offsets[high]]
        starts, ends = word_bounds(raw, own)
        words, _ = word_hashes(raw, own, (starts, ends))
        text = np.searchsorted(own, starts, "right") - 1
        long = ends - starts >= BEGINNING
        lowered = raw | np.where((raw >= 65) & (raw <= 90), 32, 0).astype(np.uint8)
        heads = run_hashes(lowered, BEGINNING)[starts[long]] if long.any() else np.empty(0, np.uint64)
        feature = np.concatenate([words, heads + np.uint64(1)]) & np.uint64(HASHED - 1)
        both = distinct(np.concatenate([text, text[long]]).astype(np.uint64) << np.uint64(32) | feature)
        yield np.full(1, high - low), both


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label columns as they are, and the text's features."""
    for batch in batches:
        lists = []
        for size, both in text_features(batch.column(0)):
            text = (both >> np.uint64(32)).astype(np.int64)
            values = (both & np.uint64(HASHED - 1)).astype(np.int32)
            lists += np.split(values, np.searchsorted(text, np.arange(1, int(size[0]))))
        yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32())), *batch.columns[1:]],
                                         names=["features", *batch.schema.names[1:]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class Linear:
    """A logistic model of some hashed features, earlier probabilities and a constant."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, text: np.ndarray, feature: np.ndarray, count: int, before: np.ndarray) -> np.ndarray:
        if len(self.features):
            place = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            known = self.features[place] == feature
            score = np.bincount(text[known], self.weights[place[known]], count)
        else:
            score = np.zeros(count)
        return sigmoid(score + before @ self.earlier + self.constant)


def fit(text: np.ndarray, feature: np.ndarray, labels: np.ndarray, before: np.ndarray, rounds: int = 150) -> Linear:
    """Logistic regression with a small penalty, by accelerated gradient steps."""
    count = len(labels)
    rate = (labels.sum() + 0.5) / (count + 1)
    if labels.min(initial=1) == labels.max(initial=0) or not count:
        return Linear(np.empty(0, np.int64), np.empty(0), np.zeros(before.shape[1]), float(logit(np.array(rate))))
    hits = np.bincount(feature[labels[text] > 0], minlength=HASHED)
    total = np.bincount(feature, minlength=HASHED)
    spread = np.abs(hits - total * rate) / np.sqrt(total * rate * (1 - rate) + 1)
    spread[total < 3] = 0
    used = np.sort(np.argpartition(-spread, USED)[:USED])
    used = used[spread[used] > 3]
    if not len(used):
        used = np.array([int(spread.argmax())])
    place = np.minimum(np.searchsorted(used, feature), len(used) - 1)
    known = used[place] == feature
    text, place = text[known], place[known]
    size = len(used)
    weights = np.zeros(size + before.shape[1] + 1)
    weights[-1] = logit(np.array(rate))
    ahead, speed = weights.copy(), 1.0
    each = np.sqrt(np.bincount(text, minlength=count).max() + before.shape[1] * 4 + 1)
    step = 4 / each ** 2 * count
    for _ in range(rounds):
        error = sigmoid(np.bincount(text, ahead[place], count) + before @ ahead[size:-1] + ahead[-1]) - labels
        slope = np.concatenate([np.bincount(place, error[text], size), error @ before, [error.sum()]]) / count
        slope[:-1] += 1e-5 * ahead[:-1]
        scale = step / np.concatenate([np.maximum(np.bincount(place, minlength=size), 1) ** 0.5 * count ** 0.5,
                                       np.full(before.shape[1] + 1, count)])
        new = ahead - scale * slope
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead, weights, speed = new + (speed - 1) / faster * (new - weights), new, faster
    return Linear(used, weights[:size], weights[size:-1], float(weights[-1]))


def fit_chain(features: list[np.ndarray], labels: np.ndarray) -> tuple[list[Linear], float]:
    """One model for each label column in order, and the last one's best limit out of fold (out of reach without positive labels)."""
    count = len(features)
    text = np.repeat(np.arange(count, dtype=np.int32), [len(f) for f in features])
    feature = np.concatenate([*features, np.empty(0, np.int32)]).astype(np.int32)
    common = np.bincount(feature, minlength=HASHED)[feature] >= 3
    text, feature = text[common], feature[common]
    fold = np.arange(count) % FOLDS
    before, models, held_out = np.zeros((count, 0)), [], np.zeros(count)
    for column in labels.T:
        models.append(fit(text, feature, column, before))
        held_out = np.zeros(count)
        for k in range(FOLDS):
            own, train = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            number = np.full(count, -1, np.int32)
            number[train] = np.arange(len(train))
            inside = number[text] >= 0
            model = fit(number[text[inside]], feature[inside], column[train], before[train])
            number[:] = -1
            number[own] = np.arange(len(own))
            inside = number[text] >= 0
            held_out[own] = model.probability(number[text[inside]], feature[inside], len(own), before[own])
        before = np.column_stack([before, logit(held_out)])
    if not labels[:, -1].any():
        return models, 2.0
    limits = np.linspace(0.05, 0.95, 19)
    right = [((held_out >= t) == (labels[:, -1] > 0)).sum() for t in limits]
    best = np.flatnonzero(np.array(right) == max(right))
    return models, float(limits[best[len(best) // 2]])


def _score(models: list[Linear]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for size, both in text_features(batch.column(1)):
                text = (both >> np.uint64(32)).astype(np.int64)
                feature = (both & np.uint64(HASHED - 1)).astype(np.int64)
                before = np.zeros((int(size[0]), 0))
                for model in models:
                    before = np.column_stack([before, logit(model.probability(text, feature, int(size[0]), before))])
                found.append(sigmoid(before))
            scores = np.concatenate(found) if found else np.zeros((0, len(models)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(scores), pa.list_(pa.float64()))],
                                             names=["row", "scores"])
    return run


def score_toxicity(documents: DataFrame, labelled: DataFrame, labels: DataFrame,
                   categories: tuple[str, ...] = ("quality", "toxic"), sample: int = 8_000) -> DataFrame:
    """``documents`` with ``scores`` (one probability for each category, in order) and ``is_toxic``.

    ``documents`` needs ``text`` and keeps all its columns.  The chain is fitted
    to ``labelled`` (``doc_id``, ``text``) with ``labels`` (``doc_id`` and a 0/1
    column for each category; the last one decides), of which at most ``sample``
    rows are taken, chosen by a hash of their id.  Labels that are null are left
    out; a document labelled twice counts as positive if one label is.  Without
    labels nothing is toxic.  Null and empty texts are never toxic.
    """
    chosen = (labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in categories])
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # at most `sample` rows of a few numbers
    rows = (labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *categories)
            .mapInArrow(_describe, "features array<int>, " + ", ".join(f"{c} int" for c in categories)).toArrow())
    truth = np.column_stack([rows[c].to_numpy() for c in categories]).astype(float)
    models, limit = fit_chain([np.asarray(f.values) for f in rows["features"]], truth)
    names = ["scores", "is_toxic"]
    keep = [c for c in documents.columns if c not in names]
    score = _score(models)

    @F.pandas_udf("array<double>")
    def scored(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], names=["row", "text"])
        return next(score(iter([batch]))).to_pandas()["scores"]

    return (documents.select(*keep, scored(F.coalesce("text", F.lit(""))).alias("scores"))
            .withColumn("is_toxic", (F.element_at("scores", -1) >= limit) & F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the chain's probabilities and whether they are toxic."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(documents, documents, labels).select(
        "doc_id", F.col("scores")[0].alias("quality_score"), F.col("scores")[1].alias("toxic_score"), "is_toxic")
