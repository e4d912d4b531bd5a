"""Truncated SVD of a sparse document-term matrix held in long form.

X has one row per article and one column per vocabulary term (at most
``vocab_size``, a parameter).  The Gram matrix X^T X is accumulated per task
with NumPy over Arrow batches of article vectors, summed across tasks by a
Spark aggregation, and decomposed on the driver: its size is vocab_size^2,
independent of the number of articles.  Projections run back on the
executors with the basis shipped in the task closure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class SvdBasis:
    components: np.ndarray  # vocab_size x k right singular vectors
    singular_values: np.ndarray
    explained: np.ndarray


def article_vectors(long_form: DataFrame, index: str = "term_index", weight: str = "weight") -> DataFrame:
    """(news_id, idx array, val array) per article; rows already partitioned by news_id stay put."""
    return long_form.groupBy("news_id").agg(
        F.collect_list(F.col(index)).alias("idx"), F.collect_list(F.col(weight).cast("double")).alias("val")
    )


def _dense(pdf: pd.DataFrame, size: int) -> np.ndarray:
    m = np.zeros((len(pdf), size))
    if len(pdf):
        rows = np.repeat(np.arange(len(pdf)), pdf["idx"].map(len))
        m[rows, np.concatenate(pdf["idx"].to_numpy()).astype(np.int64)] = np.concatenate(pdf["val"].to_numpy())
    return m


def gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """X^T X (size x size) summed over all articles."""

    def per_task(batches):
        g = np.zeros((size, size))
        for pdf in batches:
            if len(pdf):
                m = _dense(pdf, size)
                g += m.T @ m
        i, j = np.nonzero(np.triu(g))
        yield pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": g[i, j]})

    schema = T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType()),
    ])
    cells = vectors.select("idx", "val").mapInPandas(per_task, schema).groupBy("i", "j").agg(F.sum("v").alias("v"))
    pdf = cells.toPandas()
    g = np.zeros((size, size))
    g[pdf["i"].to_numpy(), pdf["j"].to_numpy()] = pdf["v"].to_numpy()
    return g + np.triu(g, 1).T


def column_sums(long_form: DataFrame, size: int, index: str = "term_index", weight: str = "weight") -> np.ndarray:
    pdf = long_form.groupBy(index).agg(F.sum(weight).alias("s")).toPandas()
    s = np.zeros(size)
    s[pdf[index].to_numpy()] = pdf["s"].to_numpy()
    return s


def fit_basis(gram: np.ndarray, sums: np.ndarray, n_rows: int, k: int) -> SvdBasis:
    """Top-k right singular vectors of X from X^T X, sign-fixed, with explained variance ratios.

    Variance of projection k is (sigma_k^2 - (sums . v_k)^2 / n) / (n - 1);
    the total is the sum of the columns' variances, from the same two inputs.
    """
    evals, evecs = np.linalg.eigh(gram)
    order = np.argsort(evals)[::-1]
    evals, evecs = np.clip(evals[order], 0.0, None), evecs[:, order]
    sigma = np.sqrt(evals)
    # Rounding errors are relative to the largest eigenvalue, not to its root.
    tol = evals[0] * max(gram.shape) * np.finfo(float).eps if len(evals) else 0.0
    rank = int(np.sum(evals > tol))
    k = min(k, rank)
    comps = evecs[:, :k].copy()
    for c in range(k):
        pivot = np.argmax(np.abs(comps[:, c]))
        if comps[pivot, c] < 0:
            comps[:, c] = -comps[:, c]
    n = max(n_rows, 1)
    proj_var = sigma[:k] ** 2 - (sums @ comps) ** 2 / n
    total_var = float(np.trace(gram) - np.sum(sums ** 2) / n)
    explained = proj_var / total_var if total_var > 0 else np.zeros(k)
    return SvdBasis(comps, sigma[:k], explained)


def project(vectors: DataFrame, basis: SvdBasis, out: str = "svd") -> DataFrame:
    """(news_id, svd array) = each article's vector times the basis."""
    comps = basis.components
    size = comps.shape[0]

    def per_batch(batches):
        for pdf in batches:
            m = _dense(pdf, size) @ comps if len(pdf) else np.zeros((0, comps.shape[1]))
            yield pd.DataFrame({"news_id": pdf["news_id"].to_numpy(), out: list(m)})

    schema = T.StructType([T.StructField("news_id", T.LongType()), T.StructField(out, T.ArrayType(T.DoubleType()))])
    return vectors.mapInPandas(per_batch, schema)
