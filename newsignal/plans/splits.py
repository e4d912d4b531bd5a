"""Reproducible samples and train/validation/test splits of current articles.

Membership is a function of news_id and a seed only (a seeded 64-bit hash),
so it does not depend on partitioning or input order, and sizes are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions.sentiment import article_label
from newsignal.operators.ordering import global_row_number, rank_by_hash
from newsignal.plans.common import articles

SEED = 42


def sample_size(n: int, percentage: float) -> int:
    return n if percentage >= 100 else max(1, math.floor(n * percentage / 100))


def exact_sample(df: DataFrame, percentage: float = 50.0, seed: int = SEED, key: str = "news_id") -> DataFrame:
    """Exactly max(1, floor(n * p / 100)) rows of ``df`` without replacement; nested in p."""
    if percentage >= 100:
        return df
    ranked = rank_by_hash(df, key, seed, name="_r")
    k = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(float(percentage)) / 100))
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(n)).where(F.col("_r") <= k).drop("_r", "_n")


def sample_exact(spark: SparkSession, data_dir: str, percentage: float = 50.0, seed: int = SEED) -> DataFrame:
    """Exact-size reproducible sample of current articles."""
    return exact_sample(articles(spark, data_dir, "news_id", "revision"), percentage, seed)


def stratify(df: DataFrame, label: str, seed: int = SEED, test: float = 0.2, validation: float = 0.1) -> DataFrame:
    """Per label with m rows: test ceil(test*m), validation ceil(val/(1-test) * rest), train the rest."""
    ranked = rank_by_hash(df, "news_id", seed, group=label, name="_r")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    n_test = F.ceil(F.col("_m") * F.lit(test))
    n_val = F.ceil((F.col("_m") - n_test) * F.lit(validation / (1 - test)))
    sizes = sizes.select(label, n_test.alias("_t"), n_val.alias("_v"))
    split = (
        F.when(F.col("_r") <= F.col("_t"), "test")
        .when(F.col("_r") <= F.col("_t") + F.col("_v"), "validation")
        .otherwise("train")
    )
    return ranked.join(F.broadcast(sizes), label).withColumn("split", split).drop("_r", "_t", "_v")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """70/10/20 split within each sentiment label."""
    cur = articles(spark, data_dir, "news_id", "sentiment", "compound").select(
        "news_id", article_label("sentiment", "compound").alias("label")
    )
    return stratify(cur, "label", seed).select("news_id", "label", "split")


def random_split_frame(df: DataFrame, seed: int = SEED, test: float = 0.2) -> DataFrame:
    """Exactly ceil(test * n) rows 'test', the rest 'train', by seeded hash of news_id."""
    ranked = rank_by_hash(df, "news_id", seed, name="_r")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.ceil(F.col("_n") * F.lit(test))
    return ranked.crossJoin(F.broadcast(n)).withColumn(
        "split", F.when(F.col("_r") <= cut, "test").otherwise("train")
    ).drop("_r", "_n")


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Unstratified reproducible 80/20 train/test split."""
    return random_split_frame(articles(spark, data_dir, "news_id"), seed).select("news_id", "split")


def ordered_split(spark: SparkSession, data_dir: str, train: float = 0.8) -> DataFrame:
    """First floor(0.8 n) articles by arrival (ingested_at, news_id) train, the rest validate."""
    cur = articles(spark, data_dir, "news_id", "ingested_at")
    ranked = global_row_number(cur, [F.col("ingested_at").asc(), F.col("news_id").asc()], "_r")
    n = cur.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(n)).select(
        "news_id", F.when(F.col("_r") <= F.floor(F.col("_n") * F.lit(train)), "train").otherwise("validation").alias("split")
    )
