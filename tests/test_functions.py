"""Edge cases of the row-level rules, on rows built in the test (including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsignal.functions import sentiment as S
from newsignal.functions.dates import calendar_columns, parse_published_date
from newsignal.functions.text import (
    clean_text,
    clean_tokens,
    extract_symbols,
    financial_term_columns,
    merge_symbol,
    symbol_candidates,
)
from newsignal.operators.ordering import global_row_number, rank_by_hash
from newsignal.operators.preprocess import add_processed_tokens
from newsignal.operators.vocabulary import build_vocabulary, encode_sequences
from newsignal.plans import articles


def one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(col.alias("y")).first()["y"]


@pytest.mark.parametrize("text,want", [
    ("<b>Year-end</b> profit up 12%! http://x.io/a", "yearend profit up"),
    ('<a href="http://x.io">Buy</a> now', "a href now"),
    (None, ""),
    ("Café 2024", "caf"),
    ("a b  c\r\n\r\nd", "a b c d"),
    ("<p\nclass=x>keep</p>", "p classxkeep"),
    ("   ", ""),
])
def test_clean_text(spark, text, want):
    assert one(spark, clean_text(F.col("x")), text) == want


def test_texts_are_cleaned_once_on_arrow_batches(spark, capsys):
    # Made-up text with white space and letters outside ASCII.
    texts = spark.createDataFrame([("Up\u2003a\x1cK\u00a0\u212a wwwx <b>\x85İ",)], "content string")
    lemmas = spark.createDataFrame([("up", "rise")], "word string, lemma string")
    processed = add_processed_tokens(texts, lemmas, stop_words=["a"]).drop("content")
    assert tuple(processed.first()) == (["rise", "k", "k", "i"], "rise k k i")
    processed.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "regexp_replace" not in plan


def test_symbols(spark):
    text = "CEO of AT&T buys BRK.A, IBM, IBM"
    assert one(spark, symbol_candidates(F.col("x")), text) == ["CEO", "AT", "T", "BRK", "A", "IBM", "IBM"]
    assert one(spark, extract_symbols(F.col("x")), text) == ["AT", "T", "BRK", "IBM", "IBM"]
    assert one(spark, extract_symbols(F.col("x")), "Q3 café CAFÉ ABCDEF R&D XYZ.B _AB") == ["R", "D", "XYZ", "B"]


def test_merge_symbol(spark):
    df = spark.createDataFrame([(["ZA"], "ZA"), (["ZA"], " zb "), (["ZA"], ""), (["ZA"], None)], "s array<string>, t string")
    got = [r[0] for r in df.select(merge_symbol("s", "t")).collect()]
    assert got == [["ZA"], ["ZA", "ZB"], ["ZA"], ["ZA"]]


def test_financial_terms(spark):
    df = spark.createDataFrame([("Shareholders share a glossy stock",), (None,)], "content string")
    rows = df.select(*financial_term_columns("content")).collect()
    assert rows[0]["share_count"] == 2 and rows[0]["loss_count"] == 1 and rows[0]["stock_count"] == 1
    assert rows[0]["financial_terms_count"] == 4
    assert rows[1]["financial_terms_count"] == 0


def test_dates_and_calendar(spark):
    vals = ["2025-03-15", "2024-03-09T06:28:56Z", "02/27/2023", "December 30, 2024", "MARCH 5, 2024",
            "2024-13-45", "2024-02-30", "n/a", "", None, " 2024-01-02 "]
    df = spark.createDataFrame([(v,) for v in vals], "date string").select(parse_published_date("date").alias("d"))
    got = [r.d for r in df.collect()]
    assert got == [dt.date(2025, 3, 15), dt.date(2024, 3, 9), dt.date(2023, 2, 27), dt.date(2024, 12, 30),
                   dt.date(2024, 3, 5), None, None, None, None, None, dt.date(2024, 1, 2)]
    cal = df.limit(1).select(*calendar_columns("d")).first()
    assert (cal.day_of_week, cal.is_weekend, cal.quarter) == (5, 1, 1)


def test_sentiment_rules(spark):
    df = spark.createDataFrame([(0.05,), (0.051,), (-0.05,), (-0.051,), (None,)], "c double")
    assert [r[0] for r in df.select(S.category_from_compound("c")).collect()] == [
        "NEUTRAL", "POSITIVE", "NEUTRAL", "NEGATIVE", "NEUTRAL"]
    m = spark.createDataFrame([(0.0,), (20.0,), (20.1,), (100.0,)], "m double")
    assert [r[0] for r in m.select(S.impact_category("m")).collect()] == [None, "very low", "low", "very high"]
    f = spark.createDataFrame([(0.4, 0.0, 0.6)], "pos double, neg double, neu double").select(*S.sentiment_feature_columns()).first()
    assert tuple(round(x, 9) for x in f) == (0.4, 0.4, 400.0, 0.4)
    p = spark.createDataFrame([([0.1, 0.2, 0.7],)], "p array<double>")
    assert p.select(S.impact_from_probabilities("p")).first()[0] == pytest.approx(80.0)
    assert p.select(S.decode_label("p")).first()[0] == "POSITIVE"
    nulls = spark.createDataFrame([(None,)], "p array<double>")
    assert nulls.select(S.decode_label("p")).first()[0] is None


def test_recommendation_bands(spark):
    df = spark.createDataFrame([(x,) for x in [75.1, 75.0, 60.0, 40.0, 25.0, 24.9, None]], "s double")
    assert [r[0] for r in df.select(S.recommendation_band("s")).collect()] == [
        "STRONG BUY", "BUY", "HOLD", "HOLD", "SELL", "STRONG SELL", "HOLD"]
    clip = spark.createDataFrame([(-5.0,), (120.0,), (None,), (50.0,)], "s double")
    assert [r[0] for r in clip.select(S.clip_impact("s")).collect()] == [0.0, 100.0, None, 50.0]
    assert spark.createDataFrame([(2.675,)], "x double").select(S.round_half_up("x", 2)).first()[0] == 2.68


def test_vocabulary_and_sequences(spark):
    fit = spark.createDataFrame([(1, ["b", "a", "b"])], "news_id long, tokens array<string>")
    vocab = build_vocabulary(fit)
    assert sorted((r.word, r.word_id) for r in vocab.collect()) == [("a", 3), ("b", 2)]
    docs = spark.createDataFrame([(7, ["a", "z", "b"]), (8, [])], "news_id long, tokens array<string>")
    got = {r.news_id: r.sequence for r in encode_sequences(docs, vocab, 5).collect()}
    assert got == {7: [3, 1, 2, 0, 0], 8: [0, 0, 0, 0, 0]}


def test_global_ranks_are_exact_and_partition_free(spark):
    df = spark.range(0, 5000).withColumn("v", (F.col("id") * 7919) % 101).repartition(7)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "r").collect()
    want = sorted(((-r.v, r.id) for r in ranked))
    got = sorted(ranked, key=lambda r: r.r)
    assert [r.r for r in got] == list(range(1, 5001))
    assert [(-r.v, r.id) for r in got] == want
    h1 = {r.news_id: r.hash_rank for r in rank_by_hash(df.withColumnRenamed("id", "news_id"), "news_id", 42).collect()}
    h2 = {r.news_id: r.hash_rank for r in rank_by_hash(spark.range(0, 5000).withColumnRenamed("id", "news_id").repartition(3), "news_id", 42).collect()}
    assert h1 == h2 and sorted(h1.values()) == list(range(1, 5001))


def test_tokens_are_totalled_without_a_row_for_each_article(spark, sf001):
    df = spark.createDataFrame([(["b", "a", "b"],), ([],)], "t array<string>").select(articles.marked_tokens(F.col("t")).alias("m"))
    assert [[tuple(x) for x in r.m] for r in df.collect()] == [[("a", 1), ("b", 1), ("b", 0)], []]
    assert "Aggregate [news_id" not in articles.lemmatize(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_stop_words_go_while_the_text_is_cleaned(spark):
    df = spark.createDataFrame([("The Year-end <b>profit</b>, and THE profit",), ("the",), (None,)], "t string").select(clean_tokens("t").alias("w"))
    assert [r.w for r in df.collect()] == [["yearend", "profit", "profit"], [], []]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and plan.count("ArrowEvalPython") == 1
