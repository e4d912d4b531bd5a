"""Current articles, the curated article table and the per-article served score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsignal.functions.dates import parse_published_date
from newsignal.functions.sentiment import normalize_label
from newsignal.functions.text import clean_field, normalize_ticker

CURATED_COLUMNS = (
    "news_id", "revision", "title", "content", "published_date", "source", "symbol",
    "neg", "neu", "pos", "compound", "sentiment", "ingested_at",
)


def latest_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Keep one row per ``key``: the first in ``order``.

    One hash shuffle on the key; Spark plans a partial per-key limit before
    the exchange, so replays and superseded versions are dropped map-side.
    The result stays hash-partitioned by ``key``, which later joins and
    aggregations on it reuse without another shuffle.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_articles(feed: DataFrame) -> DataFrame:
    """Per news_id the row with the highest revision; identical replays count once."""
    return latest_per_key(feed, "news_id", [F.col("revision").desc()])


def curate(articles: DataFrame) -> DataFrame:
    """Normalise article fields: trimmed text, canonical ticker and label, parsed date."""
    return articles.select(
        "news_id",
        "revision",
        clean_field("title").alias("title"),
        clean_field("content").alias("content"),
        parse_published_date("date").alias("published_date"),
        clean_field("source").alias("source"),
        normalize_ticker("symbol").alias("symbol"),
        "neg", "neu", "pos", "compound",
        normalize_label("sentiment").alias("sentiment"),
        "ingested_at",
    )


def merge_curated(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert curated rows by news_id: the higher revision wins.

    Both sides are curated rows, so the merge is idempotent: merging the same
    updates twice, or in several pieces, gives the same table.
    """
    both = existing.select(*CURATED_COLUMNS).unionByName(updates.select(*CURATED_COLUMNS))
    return latest_per_key(both, "news_id", [F.col("revision").desc(), F.col("ingested_at").desc()])


def latest_scores(prediction_log: DataFrame) -> DataFrame:
    """Per article the served score with the latest scored_at (ties: greater model_version)."""
    return latest_per_key(
        prediction_log, "news_id", [F.col("scored_at").desc(), F.col("model_version").desc()]
    )


def distinct_predictions(prediction_log: DataFrame) -> DataFrame:
    """One row per (news_id, model_version); rows equal on that key are copies."""
    return prediction_log.distinct()
