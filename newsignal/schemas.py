"""Explicit schemas of the input tables (no inference on read)."""

from pyspark.sql import types as T

NEWS_ARTICLES = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("neg", T.DoubleType()),
    T.StructField("neu", T.DoubleType()),
    T.StructField("pos", T.DoubleType()),
    T.StructField("compound", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

COMPANIES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("predicted_sentiment", T.StringType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
    T.StructField("impact_score", T.DoubleType()),
    T.StructField("impact_class", T.StringType()),
    T.StructField("impact_probability", T.DoubleType()),
])

UPLOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("csv_text", T.StringType()),
])

RANKING_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
])

CORPORATE_ACTIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

NOUN_LEMMAS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

TABLES = {
    "news_articles": NEWS_ARTICLES,
    "companies": COMPANIES,
    "daily_prices": DAILY_PRICES,
    "prediction_log": PREDICTION_LOG,
    "upload_batches": UPLOAD_BATCHES,
    "ranking_snapshots": RANKING_SNAPSHOTS,
    "listings": LISTINGS,
    "corporate_actions": CORPORATE_ACTIONS,
    "noun_lemmas": NOUN_LEMMAS,
}

# Schema of one record of a published ranking snapshot, in stored field order.
RANKED_STOCK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ranking_score", T.DoubleType()),
    T.StructField("impact_score_mean", T.DoubleType()),
    T.StructField("impact_score_max", T.DoubleType()),
    T.StructField("overall_sentiment_mean", T.DoubleType()),
    T.StructField("positive_ratio", T.DoubleType()),
    T.StructField("negative_ratio", T.DoubleType()),
    T.StructField("neutral_ratio", T.DoubleType()),
    T.StructField("news_count", T.LongType()),
])

CURATED_ARTICLES = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("neg", T.DoubleType()),
    T.StructField("neu", T.DoubleType()),
    T.StructField("pos", T.DoubleType()),
    T.StructField("compound", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])
