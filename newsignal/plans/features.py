"""Exact linear-algebra feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.ml import svd as SVD
from newsignal.operators.vocabulary import tfidf
from newsignal.plans.vocabulary import processed_docs
from newsignal.session import cut_lineage


def svd_features(spark: SparkSession, data_dir: str, k: int = 100, top: int = 1000) -> DataFrame:
    """Projection of each article's TF-IDF vector onto the top-k right singular vectors."""
    docs = processed_docs(spark, data_dir)
    long_form = tfidf(docs, top)
    size = top
    vectors = cut_lineage(SVD.article_vectors(long_form))
    n_rows = docs.count()
    basis = SVD.fit_basis(SVD.gram_matrix(vectors, size), SVD.column_sums(long_form, size), n_rows, k)
    kk = basis.components.shape[1]
    proj = SVD.project(vectors, basis)
    explained = F.array(*[F.lit(float(x)) for x in basis.explained])
    zeros = F.array_repeat(F.lit(0.0), kk)
    return docs.select("news_id").join(proj, "news_id", "left").select(
        "news_id", F.coalesce("svd", zeros).alias("svd"), explained.alias("explained")
    )
