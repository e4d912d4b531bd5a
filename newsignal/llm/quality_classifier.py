"""Quality classifier: regularised quadratic discriminant over statistics of whole texts.

Each class of labelled documents is a normal distribution of the statistics,
which are logarithms and log-odds so that a bell shape fits them.  A class's
covariance is drawn towards that of both classes together and towards its own
diagonal, which keeps it sound with few or one-sided examples.  The score comes
from the difference of the two log-densities: Mahalanobis distances by the
factors of the covariances, which are computed once and become constants of a
projection.  All of it runs in built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
STATISTICS = ("words", "word_length", "capitals", "other_signs", "signs_alone", "digits", "distinct_words", "distinct_lines")
PRIOR = 20


def _count(text: Column, other: str) -> Column:
    """Characters of ``text`` besides those of the class ``other``."""
    return F.length(F.regexp_replace(text, f"{other}+", ""))


def _log_odds(part: Column, whole: Column, usual: float) -> Column:
    """Log-odds of a share, as if ``PRIOR`` more cases had the usual share: short texts then look usual, not extreme."""
    return F.log((part + PRIOR * usual) / (whole - part + PRIOR * (1 - usual)))


def document_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``statistics`` (doubles in the order of STATISTICS) for each row of ``docs``, from its whole text.

    Null, for want of words, if the text is null, empty or blank.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    counted = docs.select(
        *[F.col(c) for c in keep],
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds"), F.size(F.filter(w, lambda x: ~x.rlike(r"[\p{L}\p{N}]"))).alias("alone")))[0].alias("__w"),
        F.transform(F.array(F.split(text, "\n")), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds")))[0].alias("__l"),
        F.struct(
            _count(text, r"[^\p{Lu}]").alias("capitals"), _count(text, r"[^\p{L}]").alias("letters"),
            _count(text, r"[^0-9]").alias("digits"), _count(text, r"[\p{L}\p{N}\x20\x09-\x0D]").alias("signs"),
        ).alias("__c"),
    )
    w, lines, c = (lambda name, s=s: F.col(f"{s}.{name}") for s in ("__w", "__l", "__c"))
    solid = c("letters") + c("digits") + c("signs")
    values = F.array(
        F.log1p(w("n")),
        F.log(solid / w("n")),
        _log_odds(c("capitals"), c("letters"), 0.03),
        _log_odds(c("signs"), solid, 0.03),
        _log_odds(w("alone"), w("n"), 0.01),
        _log_odds(c("digits"), solid, 0.01),
        F.log(w("kinds") + 1) - F.log(w("n") + 1),
        F.log(lines("kinds") / lines("n")),
    )
    return counted.select(*keep, F.when(w("n") > 0, values).alias("statistics"))


@dataclass
class QualityModel:
    """``share``: good documents among the labelled; for each class (bad, good) the mean, the inverse Cholesky factor of the covariance and its log-determinant."""

    share: float
    means: np.ndarray | None = None
    factors: np.ndarray | None = None
    log_dets: np.ndarray | None = None


def fit_quality_model(labelled: DataFrame, label_col: str = "quality", towards_all: float = 0.3, towards_diagonal: float = 0.1) -> QualityModel:
    """Learn from all rows of ``labelled`` that have statistics and the label 0 or 1.

    Only counts, sums and sums of products leave the tasks.  With labels of one
    class, or none, the model scores every document at that class's (smoothed) share.
    """
    d = len(STATISTICS)
    x = [F.get("statistics", F.lit(i)) for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col("statistics").isNotNull()).groupBy(F.col(label_col).cast("int").alias("label"))
    found = {r[0]: np.array(r[1:], float) for r in rows.agg(F.count("*"), *sums).collect()}
    n = np.array([found[k][0] if k in found else 0.0 for k in (0, 1)])
    share = float((n[1] + 1) / (n.sum() + 2))
    if n.min() < 2:
        return QualityModel(share)
    means = np.array([found[k][1 : d + 1] / n[k] for k in (0, 1)])
    own = np.zeros((2, d, d))
    for k in (0, 1):
        own[k][np.tril_indices(d)] = found[k][d + 1 :] / n[k]
        own[k] = np.tril(own[k]) + np.tril(own[k], -1).T - np.outer(means[k], means[k])
    both = np.tensordot(n / n.sum(), own, 1)
    shrunk = (1 - towards_all) * own + towards_all * both
    diagonal = np.einsum("kii->ki", shrunk)[:, :, None] * np.eye(d)
    shrunk = (1 - towards_diagonal) * shrunk + towards_diagonal * diagonal + 1e-4 * np.eye(d)
    lower = np.linalg.cholesky(shrunk)
    return QualityModel(share, means, np.linalg.inv(lower), 2 * np.log(np.einsum("kii->ki", lower)).sum(1))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` (with statistics) with score: the probability that a document is good.

    Documents without statistics get the share of good ones among the labelled.
    """
    if model.means is None:
        return documents.withColumn("score", F.lit(model.share))

    def density(k: int) -> Column:
        centred = [F.get("statistics", F.lit(i)) - float(m) for i, m in enumerate(model.means[k])]
        scaled = [sum((float(f) * centred[j] for j, f in enumerate(row[: i + 1])), F.lit(0.0)) for i, row in enumerate(model.factors[k])]
        return -0.5 * (sum((z * z for z in scaled), F.lit(0.0)) + float(model.log_dets[k]))

    odds = density(1) - density(0) + float(np.log(model.share / (1 - model.share)))
    return documents.withColumn("score", F.coalesce(1 / (1 + F.exp(-odds)), F.lit(model.share)))
