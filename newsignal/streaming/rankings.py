"""Continuously maintained ticker rankings, without reading earlier articles again.

An article's share in the ranking is the tickers it mentions, its compound score
and its label.  The stream's keyed state holds, for each article, the share of each
of its revisions.  A higher revision takes the old share back and
adds the new one; replays and late lower revisions change nothing.

Each micro-batch adds these changes to a table of counts for each ticker, impact
and label, from which the rankings are made.  Its size is bounded by what these
three can be, not by the number of articles.  The largest impact stays exact when
shares are taken back: it is the largest one with a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions.sentiment import article_label
from newsignal.functions.text import article_text
from newsignal.operators.ranking import _count_factor, rank_all, score_formula
from newsignal.operators.tagging import NameIndex, name_index, tickers
from newsignal.streaming.state import batch_dir, last_batch, start_on_disk

COUNTS = "symbol string, impact double, label string, n long, sum_compound double"
KEYS = ("symbol", "impact", "label")

RANKING_COLUMNS = (
    "rank", "symbol", "ranking_score", "impact_score_mean", "impact_score_max", "overall_sentiment_mean",
    "positive_ratio", "negative_ratio", "neutral_ratio", "news_count", "count_factor",
)


def shares(articles: DataFrame, index: NameIndex) -> DataFrame:
    """news_id with the share of each article version; it has no tickers if its compound is null."""
    mentioned = F.array_join(tickers(index.matches(article_text("title", "content"))), "\n")
    return articles.select(
        "news_id", "revision", F.when(F.col("compound").isNotNull(), mentioned).otherwise("").alias("symbols"),
        "compound", article_label("sentiment", "compound").alias("label"),
    )


def share_changes(stream: DataFrame, index: NameIndex) -> DataFrame:
    """What each micro-batch changes: a row for each ticker that an article's share loses (n = -1) or gains (1)."""
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it is repeated
    versions = shares(stream, index).dropDuplicates(["news_id", "revision"]).withColumn("came", now)
    known = versions.groupBy("news_id").agg(F.collect_list(F.struct("revision", "came", "symbols", "compound", "label")).alias("shares"))
    # The highest revision of an article counts, before this batch and with it.
    known = known.withColumn("now", now).select(
        "now", F.array_max(F.filter("shares", lambda s: s["came"] != F.col("now"))).alias("old"), F.array_max("shares").alias("new")
    ).where("new.came = now")
    change = lambda share, n: F.struct(F.col(share).alias("share"), F.lit(n).cast("long").alias("n"))
    changes = known.select(F.explode(F.array(change("old", -1), change("new", 1))).alias("c")).where("c.share.symbols <> ''")
    return changes.select(F.explode(F.split("c.share.symbols", "\n")).alias("symbol"), "c.share.compound", "c.share.label", "c.n")


def update_batch(changes: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add the changes of one micro-batch to the counts, and publish the ranking that they give."""
    spark = changes.sparkSession
    added = changes.groupBy("symbol", (F.abs("compound") * 100.0).alias("impact"), "label").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("compound")).alias("sum_compound")
    )
    before = last_batch(spark, state_dir, "counts", below=batch_id)
    if before:
        added = spark.read.schema(COUNTS).parquet(before).unionByName(added).groupBy(*KEYS).agg(
            F.sum("n").alias("n"), F.sum("sum_compound").alias("sum_compound")
        )
    # The changes are read once: reading them again would run the stateful part twice.
    added.where("n <> 0").write.mode("overwrite").parquet(batch_dir(state_dir, "counts", batch_id))
    counts = spark.read.schema(COUNTS).parquet(batch_dir(state_dir, "counts", batch_id))
    ranking_from_counts(counts).write.mode("overwrite").parquet(batch_dir(state_dir, "ranking", batch_id))


def ranking_from_counts(counts: DataFrame) -> DataFrame:
    """Weighted ranking from per-(ticker, impact, label) counts, with the ticker's totals behind it."""
    of_label = lambda k: F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0))
    per = counts.groupBy("symbol").agg(
        F.sum("n").alias("news_count"), F.sum("sum_compound").alias("compound_sum"),
        F.sum(F.col("n") * F.col("impact")).alias("impact_sum"), F.max("impact").alias("impact_score_max"),
        of_label("POSITIVE").alias("positive_count"), of_label("NEGATIVE").alias("negative_count"), of_label("NEUTRAL").alias("neutral_count"),
    )
    share = lambda c: F.col(c) / F.col("news_count")
    per = _count_factor(per).withColumns({
        "overall_sentiment_mean": share("compound_sum"), "impact_score_mean": share("impact_sum"),
        "positive_ratio": share("positive_count"), "negative_ratio": share("negative_count"), "neutral_ratio": share("neutral_count"),
    })
    return rank_all(per.withColumn(
        "ranking_score", score_formula(F.col("overall_sentiment_mean"), F.col("impact_score_mean")) * F.col("count_factor")
    ))


def start_rankings(stream: DataFrame, state_dir: str, checkpoint_dir: str, dictionary: DataFrame,
                   trigger: dict | None = None):
    """Start the ranking query; the ranking table is replaced after every micro-batch."""
    index = name_index(dictionary, max_names=None)
    writer = share_changes(stream, index).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: update_batch(df, batch_id, state_dir)
    )
    return start_on_disk(writer.trigger(**(trigger or {"availableNow": True})))


def _published(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = last_batch(spark, state_dir, "ranking")
    return spark.read.parquet(latest) if latest else ranking_from_counts(spark.createDataFrame([], COUNTS))


def read_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ranking after the latest completed micro-batch."""
    return _published(spark, state_dir).select(*RANKING_COLUMNS)


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each ticker's running totals after the latest completed micro-batch, ranked by the score that they give."""
    per = _published(spark, state_dir).withColumn("ranking_score", F.round("ranking_score", 9))
    return rank_all(per.drop("rank")).select(
        "rank", "symbol", "ranking_score", "news_count", F.round("compound_sum", 6).alias("compound_sum"), F.round("impact_sum", 6).alias("impact_sum"),
        "positive_count", "negative_count", "neutral_count",
    )
