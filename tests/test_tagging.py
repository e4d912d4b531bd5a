"""Company tagging and the rankings built on it, against plain-Python statements of the rules."""

import pytest
from pyspark.sql import functions as F

from newsignal.operators.tagging import company_dictionary, mention_pairs, tag_companies
from newsignal.plans import articles
from newsignal.sources import tables
from tests import brute
from tests.compare import assert_same


def _inputs(spark, data_dir):
    names = brute.dictionary([tuple(r) for r in tables.companies(spark, data_dir).collect()])
    arts = brute.current([r.asDict() for r in tables.news_articles(spark, data_dir).collect()])
    return names, arts


@pytest.mark.parametrize("tables_name", ["sf001", "odd"])
def test_tag_companies_matches_scan(spark, request, tables_name):
    data_dir = request.getfixturevalue(tables_name)
    names, arts = _inputs(spark, data_dir)
    want = [(a["news_id"], brute.tag((a["title"] or "") + " " + (a["content"] or ""), names)) for a in arts]
    got = [tuple(r) for r in articles.tag_companies(spark, data_dir).collect()]
    assert_same(got, want)


def test_longest_name_wins_and_no_overlap(spark):
    # Made-up company names and text for the test.
    dictionary = spark.createDataFrame(
        [("Acme", "ZA"), ("Acme & Co", "ZA"), ("Co Holdings", "ZB"), ("Quaka Inc.", "ZC"), ("Beta", "ZD"),
         (" Gamma\t", " zg "), ("", "ZE"), ("Delta", None)],
        "name string, symbol string",
    )
    docs = spark.createDataFrame(
        [
            (1, "Acme & Co Holdings", "and Acmeville, acme"),
            (2, None, "Quaka Inc. rose; Quaka Inc fell"),
            (3, "Beta_1 Beta2 Beta", None),
            (4, "Gamma", "Delta"),
            (5, None, None),
            (6, "(Beta)", "Quaka Inc.."),
        ],
        "news_id long, title string, content string",
    )
    for max_indexed in (100, 0):  # by the index, and by a join
        got = {r.news_id: r.mentioned_companies for r in tag_companies(docs, company_dictionary(dictionary), max_indexed).collect()}
        assert got == {1: ["ZA"], 2: ["ZC"], 3: ["ZD"], 4: ["ZG"], 5: [], 6: ["ZC", "ZD"]}


def test_very_long_article(spark):
    # Made-up names; 120,000 words.
    dictionary = spark.createDataFrame([("Acme", "ZA"), ("Acme Holdings", "ZB"), ("Beta", "ZC")], "name string, symbol string")
    docs = spark.createDataFrame([(1, None, "Acme Holdings rose. " * 40_000)], "news_id long, title string, content string")
    for max_indexed in (100, 0):
        assert tag_companies(docs, dictionary, max_indexed).first().mentioned_companies == ["ZB"]


def test_dictionary_cleaning(spark):
    d = spark.createDataFrame([(" Acme ", "za"), ("Acme", "ZA "), ("\tBeta", "ZB"), ("Beta", None)], "name string, symbol string")
    assert sorted(tuple(r) for r in company_dictionary(d).collect()) == [("Acme", "ZA"), ("Beta", "ZB")]


def test_tagging_is_partition_invariant(spark, sf001):
    from newsignal.plans.common import articles as current

    cur = current(spark, sf001, "news_id", "title", "content")
    d = company_dictionary(tables.companies(spark, sf001))
    a = tag_companies(cur, d, 0).orderBy("news_id").collect()
    b = tag_companies(cur.repartition(3, F.col("title")), d).orderBy("news_id").collect()
    assert a == b


def test_mentions_search_each_text_once(spark, capsys):
    # Made-up company names and text for the test.
    dictionary = spark.createDataFrame([("Acme", "ZA"), ("$Beta", "ZB"), ("Beta", "ZC"), ("Émile & Co.", "ZD")], "name string, symbol string")
    docs = spark.createDataFrame(
        [(1, "Acme’s $Beta", "x$Beta"), (2, None, "Émile & Co.; Émile & Co.."), (3, "none", None)], "news_id long, title string, content string"
    )
    pairs = mention_pairs(docs, dictionary)
    assert sorted(map(tuple, pairs.collect())) == [(1, "ZA"), (1, "ZB"), (1, "ZC"), (2, "ZD")]
    pairs.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
