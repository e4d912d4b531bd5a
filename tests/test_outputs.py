"""What jobs write: read back, not doubled by a second run, and used by later jobs."""

import json
import os
import re
from collections import Counter

import pytest
from newsignal.plans import articles, uploads
from newsignal.sources import tables
from newsignal.sources.news_csv import read_news_csv
from newsignal.sources.versions import newest_version, store_table


@pytest.fixture(scope="module")
def small():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _newest(spark, path):
    return spark.read.parquet(newest_version(spark, str(path)))


def _same(a, b):
    return Counter(map(str, a.collect())) == Counter(map(str, b.collect()))


def test_readers_take_the_newest_version(spark, tmp_path):
    path = str(tmp_path / "t")
    assert newest_version(spark, path) is None
    store_table(spark.range(3), path)
    store_table(spark.range(5), path)
    assert _newest(spark, path).count() == 5


def test_second_curation_changes_nothing(spark, small, tmp_path):
    path = str(tmp_path / "curated")
    first = articles.curate_articles(spark, small, path)
    assert _same(first, articles.curate_articles(spark, small, path))
    assert _same(first, _newest(spark, path))


def test_news_from_csv(spark, small, tmp_path):
    feed = tables.news_articles(spark, small)
    as_text = feed.withColumn("ingested_at", feed.ingested_at.cast("string"))  # with all digits
    shuffled = as_text.select(*reversed(feed.columns)).withColumnRenamed("title", "Title")
    shuffled.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "csv"))
    feed = feed.replace("", None)
    assert _same(feed, read_news_csv(spark, str(tmp_path / "csv")))


def test_news_from_csv_without_ids(spark, tmp_path):
    (tmp_path / "news.csv").write_text('title,content,date,extra\nA,"two\nlines, ""quoted""",2024-01-02,x\nB,,bad,y\n')
    rows = read_news_csv(spark, str(tmp_path / "news.csv")).orderBy("title").collect()
    assert [(r.title, r.content, r.revision, r.compound) for r in rows] == [("A", 'two\nlines, "quoted"', 1, None), ("B", None, 1, None)]
    assert rows[0].news_id != rows[1].news_id


def test_uploads_are_parted(spark, small, tmp_path):
    records = uploads.validate_article_batch(spark, small, str(tmp_path))
    uploads.validate_article_batch(spark, small, str(tmp_path))
    good, bad = _newest(spark, tmp_path / "accepted"), _newest(spark, tmp_path / "rejected")
    assert good.count() == records.where("valid").count() and bad.count() == records.where("not valid").count()
    assert bad.where("reason is null").isEmpty()


def _payloads(spark, folder):
    """(id, published_at, payload) of the snapshots that hold a JSON object, and the ids of the others."""
    good, bad = [], []
    for r in tables.ranking_snapshots(spark, folder).collect():
        try:
            doc = json.loads(r.payload)
        except (TypeError, ValueError):
            doc = None
        if isinstance(doc, dict):
            good.append((r.snapshot_id, r.published_at, doc))
        else:
            bad.append(r.snapshot_id)
    return good, bad
