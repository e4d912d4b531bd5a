"""Text features of new articles by stages that were fitted on earlier ones and saved."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions.dates import calendar_columns, parse_published_date
from newsignal.functions.sentiment import sentiment_feature_columns
from newsignal.ml import svd as SVD
from newsignal.operators.preprocess import add_processed_tokens
from newsignal.operators.tagging import tag_companies
from newsignal.operators.vocabulary import apply_tfidf, fit_tfidf
from newsignal.plans.common import articles, dictionary
from newsignal.session import cut_lineage, path_exists, scratch_path
from newsignal.sources import tables
from newsignal.sources.versions import store_table

FITTED_BEFORE = "2024-07-01"


def fit_text_stages(docs: DataFrame, path: str, top: int = 1000, k: int = 100) -> None:
    """Fit TF-IDF and its singular vectors on ``docs`` (news_id, processed_content) and save them at ``path``.

    One row for each gram of the vocabulary: its place, its idf and its entries
    in the ``k`` leading right singular vectors.
    """
    idf, weights = fit_tfidf(docs, top)
    gram = SVD.gram_matrix(SVD.article_vectors(weights), top)
    axes = SVD.fit_basis(gram, SVD.column_sums(weights, top), docs.count(), k).components
    rows = docs.sparkSession.createDataFrame([(i, a.tolist()) for i, a in enumerate(axes)], "term_index int, axes array<double>")
    idf.join(F.broadcast(rows), "term_index").coalesce(1).write.parquet(path)


def apply_text_stages(docs: DataFrame, path: str) -> DataFrame:
    """news_id, terms, weights (both by term) and svd of ``docs``, by the stages saved at ``path``."""
    stages = docs.sparkSession.read.parquet(path)
    fitted = stages.orderBy("term_index").select("term_index", "axes").collect()  # bounded by the vocabulary
    axes = np.zeros((max((r.term_index for r in fitted), default=-1) + 1, len(fitted[0].axes) if fitted else 0))
    for r in fitted:
        axes[r.term_index] = r.axes
    weights = cut_lineage(apply_tfidf(docs, stages.select("term", "term_index", "idf")))
    listed = weights.groupBy("news_id").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("t"))
    projected = SVD.project(SVD.article_vectors(weights), SVD.SvdBasis(axes, np.zeros(0), np.zeros(0)))
    found = listed.join(projected, "news_id")
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    return docs.select("news_id").join(found, "news_id", "left").select(
        "news_id", F.coalesce("t.term", empty("string")).alias("terms"), F.coalesce("t.weight", empty("double")).alias("weights"),
        F.coalesce("svd", F.array_repeat(F.lit(0.0), axes.shape[1])).alias("svd"),
    )


def apply_saved_features(
    spark: SparkSession, data_dir: str, stages_path: str | None = None, out_path: str | None = None, since: str = FITTED_BEFORE
) -> DataFrame:
    """Feature table of the articles that arrived from ``since`` on, stored at ``out_path``.

    The text stages are those saved at ``stages_path``; if there are none yet, they
    are fitted on the earlier articles and saved there first.
    """
    cur = add_processed_tokens(articles(spark, data_dir), tables.noun_lemmas(spark, data_dir))
    new = F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz")
    stages_path = stages_path or scratch_path(spark, "text-stages")
    if not path_exists(spark, stages_path):
        fit_text_stages(cur.where(~new).select("news_id", "processed_content"), stages_path)
    later = cut_lineage(cur.where(new).withColumn("day", parse_published_date("date")).drop("tokens"))
    tagged = tag_companies(later.select("news_id", "title", "content"), dictionary(spark, data_dir))
    others = later.select("news_id", *sentiment_feature_columns(), *calendar_columns("day"))
    features = apply_text_stages(later.select("news_id", "processed_content"), stages_path).join(others, "news_id").join(tagged, "news_id")
    return store_table(features.withColumn("num_companies", F.size("mentioned_companies")).drop("mentioned_companies"), out_path or scratch_path(spark, "new-features"))
