"""Evaluation jobs over served predictions and vendor labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions import sentiment as S
from newsignal.operators import evaluation as E
from newsignal.operators.articles import distinct_predictions
from newsignal.plans.common import articles
from newsignal.session import scratch_path
from newsignal.sources import tables
from newsignal.sources.versions import write_version


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current articles with a valid vendor label joined to their distinct served predictions."""
    cur = articles(spark, data_dir, "news_id", "sentiment", "compound").select(
        "news_id", S.normalize_label("sentiment").alias("true_label"), "compound"
    ).where(F.col("true_label").isNotNull())
    preds = distinct_predictions(tables.prediction_log(spark, data_dir)).where(
        F.col("predicted_sentiment").isNotNull()
    )
    return cur.join(preds, "news_id").withColumn("predicted_label", F.col("predicted_sentiment"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision/recall/F1 of logged sentiment per model version."""
    return E.classification_metrics(labelled_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label precision, recall, F1, support with macro and weighted rows per model version."""
    return E.classification_report(labelled_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 counts of true vs predicted sentiment per model version, zero cells included."""
    return E.confusion_grid(labelled_pairs(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of logged impact scores against the probability-implied impact, per model version."""
    log = distinct_predictions(tables.prediction_log(spark, data_dir)).where(
        F.col("probabilities").isNotNull() & F.col("impact_score").isNotNull()
    )
    rows = log.select(
        "model_version",
        S.impact_from_probabilities("probabilities").alias("y"),
        S.clip_impact("impact_score").alias("f"),
    )
    return E.regression_metrics(rows)


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and accuracy of logged probabilities against vendor labels."""
    pairs = labelled_pairs(spark, data_dir).where(F.col("probabilities").isNotNull())
    rows = pairs.withColumn("true_code", S.label_code("true_label"))
    return E.cross_entropy(rows)


def _long(df: DataFrame, model: F.Column, metrics: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return df.select(model.alias("model"), stacked.alias("_m")).select(
        "model", "_m.metric", "_m.value", F.lit(None).cast("string").alias("error")
    )


EVAL_SCHEMA = "model string, metric string, value double, error string"


def _sentiment_part(spark: SparkSession, data_dir: str) -> DataFrame:
    m = E.classification_metrics(labelled_pairs(spark, data_dir))
    return _long(m, F.concat(F.lit("sentiment:"), "model_version"), FOUR_METRICS)


def _impact_part(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = articles(spark, data_dir, "news_id", "compound").select(
        "news_id", S.impact_category(S.impact_magnitude("compound")).alias("true_label")
    ).where(F.col("true_label").isNotNull())
    preds = distinct_predictions(tables.prediction_log(spark, data_dir)).where(F.col("impact_class").isNotNull())
    pairs = cur.join(preds, "news_id").withColumn("predicted_label", F.col("impact_class"))
    return _long(E.classification_metrics(pairs), F.concat(F.lit("impact:"), "model_version"), FOUR_METRICS)


def _ranking_part(spark: SparkSession, data_dir: str) -> DataFrame:
    from newsignal.plans.snapshots import _parsed
    from newsignal.sources.snapshots import latest_stocks

    stocks = latest_stocks(_parsed(spark, data_dir))
    s = F.coalesce("overall_sentiment_mean", F.lit(0.0))
    summary = stocks.agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.avg(F.coalesce(F.col("news_count").cast("double"), F.lit(0.0))).alias("avg_news_count"),
        F.avg(s).alias("avg_sentiment"),
        F.avg(F.coalesce("impact_score_mean", F.lit(0.0))).alias("avg_impact"),
        F.avg((s > 0.1).cast("double")).alias("positive_share"),
        F.avg((s < -0.1).cast("double")).alias("negative_share"),
        F.avg(((s <= 0.1) & (s >= -0.1)).cast("double")).alias("neutral_share"),
    ).where(F.col("n_stocks") > 0)
    metrics = ["n_stocks", "avg_news_count", "avg_sentiment", "avg_impact",
               "positive_share", "negative_share", "neutral_share"]
    return _long(summary, F.lit("ranking"), metrics)


FOUR_METRICS = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted"]


def evaluate_all(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One metric table for served sentiment and impact classifiers and the latest ranking, also written as a JSON report.

    Each part runs as its own job; its result is a handful of metric rows.
    A part that fails contributes one row with its error text, and the
    other parts still run.
    """
    rows = []
    for name, part in (("sentiment", _sentiment_part), ("impact", _impact_part), ("ranking", _ranking_part)):
        try:
            rows.extend(tuple(r) for r in part(spark, data_dir).collect())
        except Exception as err:
            rows.append((name, None, None, f"{type(err).__name__}: {err}"[:500]))
    report = spark.createDataFrame(rows, EVAL_SCHEMA)
    write_version(report.coalesce(1), out_path or scratch_path(spark, "metrics"), "json")
    return report
