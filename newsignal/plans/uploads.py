"""Jobs over uploaded CSV batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsignal.plans.articles import symbols_with_supplied
from newsignal.plans.text_models import classify_frame, text_classifiers
from newsignal.session import materialize, scratch_path
from newsignal.sources import tables
from newsignal.sources.uploads import parse_batches, record_counts, validate_records
from newsignal.sources.versions import store_table, write_version


def validate_article_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data record of every upload with its article fields, validity and reason.

    Valid records go to the table ``accepted`` below ``out_dir``, the others
    with their reason to ``rejected``.
    """
    out_dir = out_dir or scratch_path(spark, "uploads")
    records = materialize(spark, validate_records(parse_batches(tables.upload_batches(spark, data_dir))), "upload-records")
    write_version(records.where("valid").drop("valid", "reason"), f"{out_dir}/accepted")
    write_version(records.where("not valid"), f"{out_dir}/rejected")
    return records


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: total, valid, invalid records and the rounded success percentage."""
    batches = tables.upload_batches(spark, data_dir)
    return record_counts(batches, validate_records(parse_batches(batches)))


def analyze_uploads(spark: SparkSession, data_dir: str, model_dir: str, out_path: str | None = None) -> DataFrame:
    """Tickers, sentiment and impact class of every valid uploaded record, by the text models saved in ``model_dir``.

    Nothing is fitted here; a missing model is an error.  The result is the
    newest version of the table at ``out_path``, so a second run doubles nothing.
    """
    sentiment, impact = text_classifiers(spark, data_dir, model_dir)
    valid = validate_records(parse_batches(tables.upload_batches(spark, data_dir))).where("valid")
    found = classify_frame(valid, tables.noun_lemmas(spark, data_dir), sentiment, impact)
    return store_table(found.select(
        "batch_id", "record_no", "title", "date", "source", "sentiment", "sentiment_probability", "impact", "impact_probability",
        symbols_with_supplied().alias("extracted_symbols"),
    ), out_path or scratch_path(spark, "analyzed-uploads"))
