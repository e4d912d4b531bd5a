"""Sizes, nesting and reproducibility of samples and splits."""

import math
from collections import Counter

from pyspark.sql import functions as F

from newsignal.plans import splits
from newsignal.plans.common import articles


def test_sample_sizes_and_nesting(spark, odd):
    n = articles(spark, odd, "news_id").count()
    s10 = {r.news_id for r in splits.sample_exact(spark, odd, 10).collect()}
    s50 = {r.news_id for r in splits.sample_exact(spark, odd, 50).collect()}
    assert len(s10) == max(1, math.floor(n * 10 / 100)) and len(s50) == math.floor(n * 0.5)
    assert s10 <= s50
    assert splits.sample_exact(spark, odd, 100).count() == n


def test_tiny_sample_sizes(spark):
    df = spark.range(7).withColumnRenamed("id", "news_id")
    assert splits.exact_sample(df, 50).count() == 3
    assert splits.exact_sample(df, 1).count() == 1


def test_stratified_sizes(spark):
    df = spark.range(300).select(F.col("id").alias("news_id"), (F.col("id") % 3).cast("string").alias("label"))
    got = Counter((r.label, r.split) for r in splits.stratify(df, "label").collect())
    for lab in "012":
        assert (got[(lab, "train")], got[(lab, "validation")], got[(lab, "test")]) == (70, 10, 20)


def test_random_split_exact_and_reproducible(spark, sf001):
    a = {r.news_id: r.split for r in splits.random_split(spark, sf001).collect()}
    b = {r.news_id: r.split for r in splits.random_split(spark, sf001).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * len(a))
