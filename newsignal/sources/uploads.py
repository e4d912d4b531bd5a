"""Uploaded CSV batches: RFC 4180 parsing and record validation.

Only the splitting of one file's text into records of fields runs in Python
(the standard ``csv`` module over Arrow batches); header handling, field
checks and validation are Spark expressions.  Each file is bounded by the
upload size limit, so one file is always a small unit of work.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsignal.functions.sentiment import round_half_up
from newsignal.functions.text import trim_unicode

ARTICLE_FIELDS = ("title", "content", "symbol", "date", "source")
REQUIRED_FIELDS = ("title", "content")


def split_records(text: str | None) -> list[list[str]]:
    """Records of an RFC 4180 text; a leading byte-order mark is ignored, empty lines skipped."""
    if text is None:
        return []
    if text.startswith("﻿"):
        text = text[1:]
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec]


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def csv_records(texts: pd.Series) -> pd.Series:
    return texts.map(split_records)


def parse_batches(batches: DataFrame) -> DataFrame:
    """One row per data record: batch_id, record_no, header names and raw fields."""
    recs = batches.select("batch_id", csv_records("csv_text").alias("_recs"))
    header = F.transform(F.element_at("_recs", 1), lambda h: F.lower(trim_unicode(h)))
    body = recs.select(
        "batch_id", header.alias("header"),
        F.posexplode(F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0)))).alias("_pos", "fields"),
    )
    return body.select("batch_id", (F.col("_pos") + 1).cast("int").alias("record_no"), "header", "fields")


def _field(name: str) -> Column:
    idx = F.array_position("header", F.lit(name)).cast("int")
    raw = F.when(idx > 0, F.try_element_at("fields", idx))
    return F.nullif(trim_unicode(raw), F.lit(""))


def validate_records(records: DataFrame) -> DataFrame:
    """Article fields of each record plus ``valid`` and the first failing ``reason``."""
    has_cols = F.array_contains("header", "title") & F.array_contains("header", "content")
    df = records.select("batch_id", "record_no", *[_field(n).alias(n) for n in ARTICLE_FIELDS],
                        has_cols.alias("_has"), (F.size("fields") == F.size("header")).alias("_fit"))
    reason = (
        F.when(~F.col("_has"), "missing column")
        .when(~F.col("_fit"), "field count")
        .when(F.col("title").isNull(), "empty title")
        .when(F.col("content").isNull(), "empty content")
    )
    return df.select(
        "batch_id", "record_no", *ARTICLE_FIELDS, reason.isNull().alias("valid"), reason.alias("reason")
    )


def record_counts(batches: DataFrame, validated: DataFrame) -> DataFrame:
    """Per batch: total, valid and invalid records and the rounded success percentage."""
    per = validated.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if("valid").alias("valid_records")
    )
    all_batches = batches.select("batch_id").join(per, "batch_id", "left")
    total = F.coalesce("total_records", F.lit(0)).cast("long")
    valid = F.coalesce("valid_records", F.lit(0)).cast("long")
    pct = F.when(total > 0, round_half_up(F.lit(100.0) * valid / total, 0).cast("int"))
    return all_batches.select(
        "batch_id", total.alias("total_records"), valid.alias("valid_records"),
        (total - valid).alias("invalid_records"), pct.alias("success_pct"),
    )
