"""All published tables from the raw feed in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions.sentiment import article_label, clip_impact
from newsignal.operators import ranking as R
from newsignal.operators.articles import curate, latest_scores
from newsignal.operators.tagging import tag_companies
from newsignal.plans.articles import processed_table
from newsignal.plans.common import articles, dictionary
from newsignal.plans.rankings import recommendations_from
from newsignal.plans.served import prediction_table
from newsignal.session import materialize, scratch_path
from newsignal.sources import tables
from newsignal.sources.versions import write_version


def published_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows of each published table.

    The current articles are found and tagged once; all tables start from what
    this stores.
    """
    cur = materialize(spark, articles(spark, data_dir), "current-articles")
    tags = tag_companies(cur.select("news_id", "title", "content"), dictionary(spark, data_dir))
    mentions = materialize(spark, tags, "mentions").where(F.size("mentioned_companies") > 0)  # filtered first, texts would be searched twice
    pairs = mentions.select("news_id", F.explode("mentioned_companies").alias("symbol"))
    scores = materialize(spark, latest_scores(tables.prediction_log(spark, data_dir)), "latest-scores")
    none = F.array().cast("array<string>")
    scored = cur.join(scores, "news_id").join(mentions, "news_id", "left").withColumn("mentioned_companies", F.coalesce("mentioned_companies", none))
    labelled = cur.where("compound is not null").select("news_id", "compound", article_label("sentiment", "compound").alias("label"))
    served = scores.select("news_id", clip_impact("impact_score").alias("impact"), F.col("predicted_sentiment").alias("label"))
    return {
        "articles": curate(cur),
        "processed": processed_table(cur.select("news_id", "content", "date"), tables.noun_lemmas(spark, data_dir)),
        "mentions": pairs,
        "predictions": prediction_table(scored),
        "ranking": R.weighted_ranking(pairs.join(labelled, "news_id")),
        "recommendations": recommendations_from(pairs.join(served, "news_id"), tables.daily_prices(spark, data_dir)),
    }


def rebuild_published_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store all published tables below ``out_dir``; rows and distinct ids of each, as stored.

    Each table is switched over once it is complete.  If one can't be built, the
    run fails, and that table and those after it keep what they had.
    """
    out_dir = out_dir or scratch_path(spark, "published")
    report = None
    for name, rows in published_tables(spark, data_dir).items():
        stored = spark.read.parquet(write_version(rows, f"{out_dir}/{name}"))
        key = "news_id" if "news_id" in stored.columns else "symbol"
        line = stored.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.count_distinct(key).alias("id_count"))
        report = report.unionByName(line) if report else line
    return report
