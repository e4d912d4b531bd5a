"""Alerts while articles stream in: a company gets far more news in a day than usual.

An article counts once, by its first delivery; the stream's keyed state remembers
which articles have come.  Each micro-batch adds its articles to a table of counts
for each ticker and day, which keeps only the days that later alerts look back on.
The stream must bring articles in the order of their arrival, so the days before
an article's own are complete when it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsignal.functions.text import article_text
from newsignal.operators.tagging import NameIndex, name_index, tickers
from newsignal.streaming.state import batch_dir, last_batch, start_on_disk

LOOK_BACK_DAYS = 28
LEAST_ARTICLES = 3
TIMES_USUAL = 3

COUNTS = "symbol string, day date, n long"
ALERTS = "symbol string, day date, alerted_at timestamp_ntz, article_count long, prior_count long"


def arrivals(stream: DataFrame, index: NameIndex) -> DataFrame:
    """Each article of ``stream`` once, with the tickers that its first delivery names.

    That is the earliest row of the micro-batch that first brings it; of equally early ones the lowest revision.
    """
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it is repeated
    tagged = stream.select("news_id", "revision", "ingested_at", tickers(index.matches(article_text("title", "content"))).alias("symbols"))
    seen = tagged.withColumn("came", now).groupBy("news_id").agg(
        F.min_by(F.struct("ingested_at", "symbols"), F.struct("came", "ingested_at", "revision")).alias("first"),
        F.min("came").alias("since"), F.max("came").alias("until"),
    )
    return seen.withColumn("now", now).where("since = now and until = now").select("news_id", "first.*")


def alerts_of(mentions: DataFrame, before: DataFrame, counts: DataFrame, feed_start: DataFrame) -> DataFrame:
    """Alerts that one batch's ``mentions`` (symbol, day, ingested_at, news_id) raise.

    ``before`` and ``counts`` are the articles of each ticker and day without and
    with the batch, ``feed_start`` the one-row date of the first article.
    """
    # A row for each day with news, so the days looked back on are found by range.
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("day")).rangeBetween(-LOOK_BACK_DAYS, -1)
    prior = F.coalesce(F.sum("n").over(by_day), F.lit(0))
    needed = F.greatest(F.lit(LEAST_ARTICLES), F.ceil(TIMES_USUAL * F.col("prior_count") / LOOK_BACK_DAYS))
    bounds = counts.withColumn("prior_count", prior).withColumn("article_count", needed).where("n >= article_count")
    bounds = bounds.join(before.withColumnRenamed("n", "earlier"), ["symbol", "day"], "left").fillna(0, ["earlier"]).where("earlier < article_count")
    late_enough = F.date_diff("day", "start") >= LOOK_BACK_DAYS
    bounds = bounds.join(F.broadcast(feed_start), late_enough).select("symbol", "day", "prior_count", "article_count", "earlier")
    # Only the batch's own articles of tickers and days that reach their bound in it are put in order.
    number = F.row_number().over(Window.partitionBy("symbol", "day").orderBy("ingested_at", "news_id"))
    numbered = mentions.join(bounds, ["symbol", "day"]).withColumn("number", F.col("earlier") + number)
    return numbered.where("number = article_count").select(
        "symbol", "day", F.col("ingested_at").alias("alerted_at"), F.col("article_count").cast("long").alias("article_count"), "prior_count"
    )


def update_batch(arrived: DataFrame, batch_id: int, state_dir: str) -> None:
    """Count the articles of one micro-batch and write the alerts that they raise; a repeated batch writes the same again."""
    spark = arrived.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(batch_dir(state_dir, name, batch_id))
        return spark.read.schema(df.schema).parquet(batch_dir(state_dir, name, batch_id))

    def earlier(name: str, schema: str) -> DataFrame:
        folder = last_batch(spark, state_dir, name, below=batch_id)
        return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)

    # Stored first: reading the stream's batch twice would run the stateful part twice.
    arrived = stored(arrived.withColumn("day", F.to_date("ingested_at")), "arrivals")
    start = earlier("start", "start date").unionByName(arrived.select(F.col("day").alias("start")))
    start = stored(start.agg(F.min("start").alias("start")), "start")
    mentions = arrived.select("news_id", "ingested_at", "day", F.explode("symbols").alias("symbol"))
    before = earlier("counts", COUNTS)
    added = mentions.groupBy("symbol", "day").agg(F.count("*").alias("n"))
    counts = before.unionByName(added).groupBy("symbol", "day").agg(F.sum("n").alias("n"))
    stored(alerts_of(mentions, before, counts, start), "alerts")
    newest = counts.agg(F.date_sub(F.max("day"), LOOK_BACK_DAYS).alias("oldest_used"))
    stored(counts.join(F.broadcast(newest), F.col("day") >= F.col("oldest_used")).drop("oldest_used"), "counts")


def start_alerts(stream: DataFrame, state_dir: str, checkpoint_dir: str, dictionary: DataFrame, trigger: dict | None = None):
    """Start the query that raises alerts; each is written by the micro-batch that brings its article."""
    writer = arrivals(stream, name_index(dictionary, max_names=None)).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: update_batch(df, batch_id, state_dir)
    )
    return start_on_disk(writer.trigger(**(trigger or {"availableNow": True})))


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far."""
    if last_batch(spark, state_dir, "alerts") is None:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{state_dir.rstrip('/')}/alerts/batch_id=*")
