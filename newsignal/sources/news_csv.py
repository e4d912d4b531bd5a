"""News articles from CSV files that each name their columns in a header line.

Spark gives all files of one read the columns of the first header, so files are
grouped by their header lines and each group is read by its own names.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsignal.schemas import NEWS_ARTICLES
from newsignal.session import first_line

# Other names under which files deliver a column.
ALIASES = {"news": "content"}
# Lines end at a line feed; if Spark looks for the line end itself, it changes line breaks inside of fields to it.
READ_OPTIONS = {"header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "maxCharsPerColumn": -1, "recursiveFileLookup": True}


def header_columns(line: str) -> tuple[str, ...]:
    """Column names of a header line: trimmed, lower case, without a byte-order mark; aliases resolved.

    A column that comes twice keeps its name at its first place only, and a
    proper name goes before an alias.
    """
    names = [c.strip().lower() for c in next(csv.reader([line.removeprefix("﻿")]), [])]
    names = [ALIASES[c] if c in ALIASES and ALIASES[c] not in names else c for c in names]
    return tuple(c if c not in names[:i] else "" for i, c in enumerate(names))


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files below ``path`` by their columns, in order, and whether a carriage return ends their lines; empty files are left out."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    files = sorted(r.path for r in listed.collect())  # names only
    with ThreadPoolExecutor(32) as pool:
        lines = list(pool.map(lambda f: first_line(spark, f), files))
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for name, line in zip(files, lines, strict=True):
        if line is None:
            continue
        columns = header_columns(line)
        if "content" not in columns:
            raise ValueError(f"{name} has neither a column 'content' nor 'news'")
        groups.setdefault((columns, line.endswith("\r")), []).append(name)
    return groups


def _typed(raw: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The feed's columns from a group's text columns c0, c1, ..."""
    text = {n: F.nullif(F.col(f"c{i}"), F.lit("")) for i, n in enumerate(names)}
    fields = {f.name: text.get(f.name, F.lit(None)).try_cast(f.dataType) for f in NEWS_ARTICLES.fields}
    if "news_id" not in names:
        fields["news_id"] = F.xxhash64(fields["title"], fields["content"], fields["date"])
    if "revision" not in names:
        fields["revision"] = F.lit(1)
    return raw.select(*[c.alias(k) for k, c in fields.items()])


def read_news_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all CSV files below ``path``, in the columns of the feed.

    Columns are found by the names in each file's own header line, in any order
    and letter case; ``news`` counts as ``content``, and a file with neither is an
    error.  Missing columns are null, as are empty fields and values that don't
    parse; text is kept as it is.  Without ids an article's id is a hash of its
    title, text and date; without revisions every row is the first one.  Fields
    may hold line breaks, so one task reads a whole file: deliver a large feed
    as many files.
    """
    parts = []
    for (names, returns), files in files_by_header(spark, path).items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(files)
        if returns:
            last = schema.names[-1]
            raw = raw.withColumn(last, F.regexp_replace(last, r"\r\z", ""))
        parts.append(_typed(raw, names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], NEWS_ARTICLES)
