"""Toxicity scores from a character n-gram classifier with naive Bayes features.

Every text becomes the set of its hashed 3 to 5 byte n-grams. Each n-gram counts as much as the logarithm of how much
more often toxic texts hold it than clean ones, and a logistic regression on these values learns the final weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices

FEATURES = 1 << 18
GRAM_BYTES = (3, 4, 5)
SAMPLE_PER_CLASS = 1500
MIN_TEXTS = 5
BLOCK_TEXTS = 100
REJECT_FROM = 0.7


@dataclass(frozen=True)
class Classifier:
    """A weight per hashed n-gram, and the score's log-odds for a text without any."""

    weights: np.ndarray
    intercept: float


def gram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct hashed n-grams, white space and case (A-Z) evened out; null and empty texts have none."""
    for data, offsets in slices(column):
        lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
        letters = np.where((lower >= 9) & (lower <= 13), np.uint8(32), lower).astype(np.uint64)
        codes = []
        for n in GRAM_BYTES:
            code = np.full(max(len(letters) - n + 1, 0), n, np.uint64)
            for k in range(n):
                code = code << np.uint64(8) | letters[k : k + len(code)]
            codes.append((mix(code) % np.uint64(FEATURES)).astype(np.int32))
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = [code[a : max(a, b - n + 1)] for n, code in zip(GRAM_BYTES, codes, strict=True)]
            yield np.unique(np.concatenate(own))


def fit(grams: list[np.ndarray], toxic: np.ndarray, rounds: int = 60, penalty: float = 0.1) -> Classifier:
    """Learn weights from texts' n-gram sets and their 0/1 labels.

    Scores take toxic and clean texts as equally likely, whatever the sample holds of each. With labels of one class
    only, every text scores 0.5.
    """
    if len({label for label, g in zip(toxic.tolist(), grams, strict=True) if len(g)}) < 2:
        return Classifier(np.zeros(FEATURES), 0.0)
    grams, toxic = [g for g in grams if len(g)], toxic[[len(g) > 0 for g in grams]]
    n, blocks = len(grams), range(0, len(grams), BLOCK_TEXTS)

    def per_gram(texts: np.ndarray) -> np.ndarray:
        """For every n-gram, the sum of the values of the texts that hold it."""
        total = np.zeros(FEATURES)
        for k in blocks:
            own = grams[k : k + BLOCK_TEXTS]
            total += np.bincount(np.concatenate(own), np.repeat(texts[k : k + BLOCK_TEXTS], [len(g) for g in own]), FEATURES)
        return total

    def per_text(weights: np.ndarray) -> np.ndarray:
        return np.array([weights[g].sum() for g in grams])

    in_toxic, in_clean = per_gram(toxic), per_gram(1 - toxic)
    ratio = np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((in_clean + 1) / ((1 - toxic).sum() + 2))
    ratio[in_toxic + in_clean < MIN_TEXTS] = 0
    grams = [g[ratio[g] != 0] for g in grams]

    # Accelerated gradient descent on the mean logistic loss. Power iteration finds the curvature, and so the step.
    direction, curvature = np.abs(ratio) / max(np.linalg.norm(ratio), 1e-12), 0.0
    for _ in range(12):
        direction = ratio * per_gram(per_text(ratio * direction))
        curvature = np.linalg.norm(direction)
        direction /= max(curvature, 1e-12)
    step = 1 / (0.3 * curvature / n + penalty / n + 0.25)
    weights, bias = np.zeros(FEATURES), 0.0
    ahead, ahead_bias = weights, bias
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(per_text(ratio * ahead) + ahead_bias, -50, 50))) - toxic
        new = ahead - step * (ratio * per_gram(error) + penalty * ahead) / n
        new_bias = ahead_bias - step * error.mean()
        ahead, ahead_bias = new + k / (k + 3) * (new - weights), new_bias + k / (k + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    sample_odds = np.log(toxic.sum() / (1 - toxic).sum())
    return Classifier(weights * ratio, float(bias - sample_odds))


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> Classifier:
    """Fit a classifier on labelled documents.

    Takes up to ``SAMPLE_PER_CLASS`` documents of each class, picked by a hash of ``doc_id``, and their whole texts.
    ``labels`` has ``doc_id`` and ``toxic``; rows where either is null or ``toxic`` is neither 0 nor 1 are left out,
    and of repeated ones the larger label counts. ``usable`` can hold further labels back.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    known = (known if usable is None else known.where(usable)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = {
        r.doc_id: r.toxic for k in (0, 1) for r in known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS).collect()
    }
    chosen = documents.where(F.col("doc_id").isin(list(picked))) if picked else documents.limit(0)
    sample = chosen.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_grams, "doc_id long, grams array<int>").toArrow()
    grams = [g.values.to_numpy() for g in sample.column("grams")]
    toxic = np.array([picked[i] for i in sample.column("doc_id").to_pylist()], float)
    return fit(grams, toxic)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array(list(gram_sets(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "grams"])


def score(documents: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row; null texts count as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value.weights, shared.value.intercept
        for batch in batches:
            odds = np.array([weights[g].sum() for g in gram_sets(batch.column("text"))]) + intercept
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scored, "doc_id long, score double")


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold, 0 to 2, by the checksum of its id as text; fold 1 is held out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a classifier that never saw the labels of the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(documents, labels, fold() != 1)
    return score(documents, model).select(
        "doc_id", (fold() == 1).alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without those that the classifier rejects, a score of ``REJECT_FROM`` or more.

    The labels come from the ``labels`` table. Rows with a null ``doc_id`` stay, as nothing else can name them.
    """
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), fold() != 1)
    rejected = score(documents, model).where(F.col("score") >= REJECT_FROM).select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti")
