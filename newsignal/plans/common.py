"""Shared inputs of the jobs: current articles, dictionary, served scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions.sentiment import article_label
from newsignal.operators.articles import current_articles, latest_scores
from newsignal.operators.tagging import company_dictionary, mention_pairs
from newsignal.sources import tables


def articles(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Current articles (highest revision per news_id) of the feed in ``data_dir``."""
    cur = current_articles(tables.news_articles(spark, data_dir))
    return cur.select(*cols) if cols else cur


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_dictionary(tables.companies(spark, data_dir))


def mentions(spark: SparkSession, data_dir: str, cur: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    cur = cur if cur is not None else articles(spark, data_dir, "news_id", "title", "content")
    return mention_pairs(cur, dictionary(spark, data_dir), carry)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(article, ticker) rows with compound, label and published date, from one pass over the feed."""
    from newsignal.functions.dates import parse_published_date

    cur = articles(spark, data_dir).select(
        "news_id", "title", "content", "compound", article_label("sentiment", "compound").alias("label"),
        parse_published_date("date").alias("published_date"),
    )
    return mentions(spark, data_dir, cur, carry=("compound", "label", "published_date"))


def scored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles joined to their latest served score (unscored ones dropped)."""
    cur = articles(spark, data_dir)
    scores = latest_scores(tables.prediction_log(spark, data_dir)).drop("revision")
    return cur.join(scores, "news_id")


def scored_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null raw impact scores of scored current articles."""
    cur = articles(spark, data_dir, "news_id")
    scores = latest_scores(tables.prediction_log(spark, data_dir))
    return cur.join(scores, "news_id").where(F.col("impact_score").isNotNull()).select("news_id", "impact_score")
