"""Batch scoring of padded id sequences with a caller-supplied model.

``score_sequences`` wraps any NumPy-callable sequence model in
``predict_batch_udf`` so Spark feeds it Arrow batches of exactly
``batch_size`` sequences per call.  The default model is a bag-of-ids
multinomial naive Bayes whose per-id class weights come from a Spark
aggregation over the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsignal.functions.sentiment import label_at
from pyspark.sql import types as T

from newsignal.functions.sentiment import LABELS

BATCH_SIZE = 64


def fit_id_bayes(sequences: DataFrame, labels: DataFrame, vocab_size: int, alpha: float = 1.0) -> np.ndarray:
    """Log-probability table (vocab_size + 1) x 3 of ids per class, plus log priors in the last row.

    Counts are one aggregation over (id, class) pairs; the table is bounded by
    the vocabulary size.
    """
    joined = sequences.join(labels, "news_id")
    ids = joined.select("code", F.explode("sequence").alias("id")).where(F.col("id") > 0)
    counts = ids.groupBy("id", "code").agg(F.count(F.lit(1)).alias("n")).toPandas()
    priors = joined.groupBy("code").agg(F.count(F.lit(1)).alias("n")).toPandas()
    k = len(LABELS)
    table = np.full((vocab_size + 1, k), alpha)
    for i, c, n in zip(counts["id"], counts["code"], counts["n"]):
        table[int(i), int(c)] += n
    logp = np.log(table / table.sum(axis=0, keepdims=True))
    prior = np.full(k, alpha)
    for c, n in zip(priors["code"], priors["n"]):
        prior[int(c)] += n
    return np.vstack([logp, np.log(prior / prior.sum())])


def id_bayes_model(weights: np.ndarray) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A ``make_predict_fn`` for predict_batch_udf from a fitted log-probability table."""

    def make():
        logp, prior = weights[:-1], weights[-1]

        def predict(batch: np.ndarray) -> np.ndarray:
            ids = batch.astype(np.int64)
            mask = (ids > 0)[..., None]
            scores = (logp[ids] * mask).sum(axis=1) + prior
            scores -= scores.max(axis=1, keepdims=True)
            e = np.exp(scores)
            return e / e.sum(axis=1, keepdims=True)

        return predict

    return make


def score_sequences(sequences: DataFrame, make_predict_fn, length: int = 200, batch_size: int = BATCH_SIZE) -> DataFrame:
    """(news_id, probabilities, label) from a sequence model applied in batches."""
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[length]],
    )
    probs = udf(F.col("sequence").cast("array<int>"))
    out = sequences.select("news_id", probs.alias("probabilities"))
    pos = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    return out.withColumn("label", label_at(LABELS, pos))
