"""Rankings as they stood in the past."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsignal.functions.sentiment import article_label, clip_impact, recommendation_band
from newsignal.operators.market import monthly_returns
from newsignal.operators.ranking import score_formula
from newsignal.operators.tagging import mention_pairs
from newsignal.plans.common import dictionary
from newsignal.plans.snapshots import snapshot_payloads
from newsignal.session import cut_lineage, scratch_path
from newsignal.sources import tables
from newsignal.sources.versions import write_version

MONTHS = tuple(dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 25))


def _place(days: Sequence[dt.date], t: Column) -> Column:
    """How many of ``days`` come no later than ``t``: the place of the first one that sees what came at ``t``."""
    return F.size(F.filter(F.array(*[F.lit(d).cast("timestamp_ntz") for d in days]), lambda d: d <= t))


def valid_versions(feed: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Article versions that were the current one on some of ``days``, with the places of the first such day and of the first one after.

    A version counts from the first day after its arrival until a higher revision
    has arrived; a lower one that comes later never counts.
    """
    versions = feed.groupBy("news_id", "revision").agg(
        F.min("ingested_at").alias("arrived"), *[F.any_value(c).alias(c) for c in ("title", "content", "compound", "sentiment")]
    )
    higher = Window.partitionBy("news_id").orderBy(F.col("revision").desc()).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("replaced", F.min("arrived").over(higher))
    until = F.when(F.col("replaced").isNull(), len(days)).otherwise(_place(days, F.col("replaced")))
    return versions.withColumns({"first": _place(days, F.col("arrived")), "until": until}).where(F.col("first") < F.col("until"))


def rankings_on(feed: DataFrame, names: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The weighted ranking on each of ``days``, from what had arrived before that day, in one pass over ``feed``.

    Articles of a ticker that count on the same days are summed up before the
    days are told apart, so the rows behind the rankings are bounded by tickers
    and pairs of days.
    """
    current = valid_versions(feed, days).where("compound is not null").withColumn("label", article_label("sentiment", "compound"))
    rows = mention_pairs(current, names, carry=("compound", "label", "first", "until"))
    impact, of_label = F.abs("compound") * 100.0, lambda k: F.count_if(F.col("label") == k)
    spans = rows.groupBy("symbol", "first", "until").agg(
        F.count("*").alias("n"), F.sum("compound").alias("compound"), F.sum(impact).alias("impact"), F.max(impact).alias("top"),
        of_label("POSITIVE").alias("positive"), of_label("NEGATIVE").alias("negative"), of_label("NEUTRAL").alias("neutral"),
    )
    each = spans.withColumn("day", F.explode(F.sequence("first", F.col("until") - 1)))
    total = {c: F.sum(c) for c in ("n", "compound", "impact", "positive", "negative", "neutral")}
    per = cut_lineage(each.groupBy("day", "symbol").agg(F.max("top").alias("top"), *[x.alias(c) for c, x in total.items()]))
    per = per.join(F.broadcast(per.groupBy("day").agg(F.max("n").alias("most"))), "day")  # one row for each day
    mean = lambda c: F.col(c) / F.col("n")
    score = score_formula(mean("compound"), mean("impact")) * F.log1p("n") / F.log1p("most")
    scored = per.select(
        F.get(F.array(*map(F.lit, days)), F.col("day")).alias("as_of"), "symbol", F.round(score, 9).alias("ranking_score"),
        F.round(mean("impact"), 9).alias("impact_score_mean"), F.round("top", 9).alias("impact_score_max"), F.round(mean("compound"), 9).alias("overall_sentiment_mean"),
        *[F.round(mean(k), 9).alias(f"{k}_ratio") for k in ("positive", "negative", "neutral")], F.col("n").alias("news_count"),
    )
    place = F.row_number().over(Window.partitionBy("as_of").orderBy(F.col("ranking_score").desc(), "symbol"))  # at most a dictionary's tickers
    return scored.select("as_of", place.alias("rank"), *scored.columns[1:])


def backfill_rankings(spark: SparkSession, data_dir: str, days: Sequence[dt.date] = MONTHS, store_path: str | None = None) -> DataFrame:
    """The ranking as it stood on each of ``days``; their snapshots replace those that an earlier run published at ``store_path``."""
    ranked = cut_lineage(rankings_on(tables.news_articles(spark, data_dir), dictionary(spark, data_dir), days))
    payloads = snapshot_payloads(ranked.withColumn("timestamp", F.date_format("as_of", "yyyy-MM-dd'T'HH:mm:ss")), "as_of", "timestamp")
    snapshots = payloads.select(
        F.date_format("as_of", "yyyyMMdd").cast("long").alias("snapshot_id"), F.col("as_of").cast("timestamp_ntz").alias("published_at"), "payload"
    )
    write_version(snapshots, store_path or scratch_path(spark, "past-rankings"))
    return ranked


def valid_scores(log: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Impact and label of each served score that was its article's latest on some of ``days``, with places as in ``valid_versions``."""
    served = log.select("news_id", "scored_at", "model_version", clip_impact("impact_score").alias("impact"), F.col("predicted_sentiment").alias("label")).distinct()
    replaced = F.lead("scored_at").over(Window.partitionBy("news_id").orderBy("scored_at", "model_version"))
    spans = served.withColumn("replaced", replaced).select(
        "news_id", "impact", "label", _place(days, F.col("scored_at")).alias("score_first"),
        F.when(F.col("replaced").isNull(), len(days)).otherwise(_place(days, F.col("replaced"))).alias("score_until"),
    )
    return spans.where(F.col("score_first") < F.col("score_until"))


def ratings_on(feed: DataFrame, log: DataFrame, names: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """(as_of, symbol, recommendation) of every rated ticker on each of ``days``, from what was known before that day.

    As in ``rankings_on``, scores that count on the same days are summed up first.
    """
    rows = mention_pairs(valid_versions(feed, days), names, carry=("first", "until")).join(valid_scores(log, days), "news_id")
    first, until = F.greatest("first", "score_first"), F.least("until", "score_until")
    spans = rows.select("symbol", "label", "impact", first.alias("first"), until.alias("until")).where(F.col("first") < F.col("until"))
    spans = spans.groupBy("symbol", "label", "first", "until").agg(F.sum("impact").alias("impact"), F.count("impact").alias("n"), F.count("*").alias("rows"))
    each = spans.withColumn("day", F.explode(F.sequence("first", F.col("until") - 1)))
    by_label = each.groupBy("day", "symbol", "label").agg(*[F.sum(c).alias(c) for c in ("impact", "n", "rows")])
    usual = F.when(F.col("label").isNotNull(), F.struct(-F.col("rows"), "label"))  # most frequent, then first in the alphabet
    rated = by_label.groupBy("day", "symbol").agg((F.try_divide(F.sum("impact"), F.sum("n"))).alias("mean"), F.min_by("label", usual).alias("sentiment"))
    score = F.round(F.when(F.col("sentiment") == "NEGATIVE", F.col("mean") / 2).otherwise(F.col("mean")), 9)
    return rated.where("mean is not null").select(
        F.get(F.array(*map(F.lit, days)), F.col("day")).alias("as_of"), "symbol", recommendation_band(score).alias("recommendation")
    )


def backtest_recommendations(spark: SparkSession, data_dir: str, months: Sequence[dt.date] = MONTHS[:22]) -> DataFrame:
    """What each month's recommendations earned until the next month, against all priced tickers.

    ``months`` holds first days of months; a rating uses only articles and scores that had arrived before that day.
    """
    rated = ratings_on(tables.news_articles(spark, data_dir), tables.prediction_log(spark, data_dir), dictionary(spark, data_dir), months)
    returns = monthly_returns(tables.daily_prices(spark, data_dir)).withColumnRenamed("month", "as_of").where(F.col("as_of").isin(list(months)))
    market = returns.groupBy("as_of").agg(F.avg("return_pct").alias("market_return_pct"))  # a row for each month
    earned = rated.join(returns, ["as_of", "symbol"], "left").groupBy("as_of", "recommendation").agg(
        F.count("*").alias("rated_count"), F.count("return_pct").alias("priced_count"), F.avg("return_pct").alias("mean_return_pct")
    )
    return earned.join(F.broadcast(market), "as_of", "left")
