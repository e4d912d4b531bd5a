"""Per-article jobs: curation, text processing, tagging and score-derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions import sentiment as S
from newsignal.functions.dates import calendar_columns, parse_published_date
from newsignal.functions.text import (
    article_text,
    clean_text,
    extract_symbols,
    financial_term_columns,
    merge_symbol,
    symbol_candidates,
)
from newsignal.operators.articles import curate, merge_curated
from newsignal.operators.preprocess import add_processed_tokens
from newsignal.operators.tagging import matched_names, tickers
from newsignal.operators.tagging import tag_companies as tag
from newsignal.plans.common import articles, dictionary
from newsignal.session import cut_lineage, scratch_path
from newsignal.sources import tables
from newsignal.sources.news_csv import read_news_csv
from newsignal.sources.versions import newest_version, store_table


def curate_articles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current articles with trimmed fields, canonical tickers and labels, parsed dates.

    They are merged into the curated table at ``out_path``, where the higher
    revision of an article wins; a second run changes nothing.
    """
    rows = curate(articles(spark, data_dir))
    before = newest_version(spark, out_path) if out_path else None
    if before:
        rows = merge_curated(spark.read.parquet(before), rows)
    return store_table(rows, out_path or scratch_path(spark, "curated"))


def import_news_csv(spark: SparkSession, csv_dir: str, out_path: str | None = None) -> DataFrame:
    """Load all news CSV files below ``csv_dir`` into the article table at ``out_path``, one row for each revision of an article."""
    rows = read_news_csv(spark, csv_dir).dropDuplicates(["news_id", "revision"])
    return store_table(rows, out_path or scratch_path(spark, "articles"))


def process_news(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Processed article table: lemmatized text, symbol candidates, term total, calendar parts.

    Articles with null content or an unparsable date are dropped.  The table at
    ``out_path`` gets a new version.
    """
    return store_table(processed_articles(spark, data_dir), out_path or scratch_path(spark, "processed"))


def processed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the processed article table."""
    return processed_table(articles(spark, data_dir, "news_id", "content", "date"), tables.noun_lemmas(spark, data_dir))


def processed_table(cur: DataFrame, lemmas: DataFrame) -> DataFrame:
    """The processed form of the current articles ``cur`` that have a text and a date."""
    cur = cur.withColumn("published_date", parse_published_date("date")).where(
        F.col("content").isNotNull() & F.col("published_date").isNotNull()
    )
    df = add_processed_tokens(cur, lemmas)
    terms = financial_term_columns("content")
    return df.select(
        "news_id",
        "processed_content",
        F.array_join(symbol_candidates("content"), ",").alias("extracted_symbols"),
        terms[-1],
        "published_date",
        *calendar_columns("published_date", with_weekend=False),
    )


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current article body normalised to lower-case ASCII words."""
    return articles(spark, data_dir, "news_id", "content").select("news_id", clean_text("content").alias("cleaned_text"))


def preprocess_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed token list and text of each current article body."""
    cur = articles(spark, data_dir, "news_id", "content")
    df = add_processed_tokens(cur, tables.noun_lemmas(spark, data_dir))
    return df.select("news_id", "tokens", "processed_content")


def marked_tokens(tokens: Column) -> Column:
    """(token, first) for each token, sorted; first is 1 for one of equal tokens and 0 for the others."""
    is_first = lambda ts, t, i: F.when((i > 0) & (F.get(ts, i - 1) == t), 0).otherwise(1)
    marked = lambda ts: F.transform(ts, lambda t, i: F.struct(t.alias("token"), is_first(ts, t, i).alias("first")))
    # The one-element array lets the tokens be sorted once, not for each of them.
    return F.transform(F.array(F.sort_array(tokens)), marked)[0]


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus map from each distinct filtered token to its lemma, with counts.

    Each article marks the first of its equal tokens, so tasks keep totals for
    the words of the language, not for the words of every article.
    """
    from newsignal.operators.preprocess import filtered_tokens

    cur = articles(spark, data_dir, "news_id", "content")
    per_token = cur.select(F.inline(marked_tokens(filtered_tokens("content")))).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("articles")
    )
    lemmas = tables.noun_lemmas(spark, data_dir).withColumnRenamed("word", "token")
    return per_token.join(F.broadcast(lemmas), "token", "left").select(
        "token", F.coalesce("lemma", "token").alias("lemma"), "occurrences", "articles"
    )


def financial_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seventeen financial-term substring counts of the raw body, plus their total."""
    cur = articles(spark, data_dir, "news_id", "content")
    return cur.select("news_id", *financial_term_columns("content"))


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, word count, mean word length and distinct-word ratio of processed text."""
    cur = articles(spark, data_dir, "news_id", "content")
    df = add_processed_tokens(cur, tables.noun_lemmas(spark, data_dir))
    n = F.size("tokens")
    letters = F.aggregate("tokens", F.lit(0), lambda acc, t: acc + F.length(t))
    return df.select(
        "news_id",
        F.length("processed_content").cast("int").alias("text_length"),
        n.cast("int").alias("word_count"),
        F.when(n > 0, letters / n).otherwise(F.lit(0.0)).alias("avg_word_length"),
        F.when(n > 0, F.size(F.array_distinct("tokens")) / n).otherwise(F.lit(0.0)).alias("unique_word_ratio"),
    )


def article_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed publication date and calendar parts; unparsable dates are dropped."""
    cur = articles(spark, data_dir, "news_id", "date")
    df = cur.select("news_id", parse_published_date("date").alias("published_date")).where(
        F.col("published_date").isNotNull()
    )
    return df.select("news_id", "published_date", *calendar_columns("published_date"))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment category, sign, ratios and impact magnitude/category from vendor scores."""
    cur = articles(spark, data_dir, "news_id", "neg", "neu", "pos", "compound")
    mag = S.impact_magnitude("compound")
    return cur.select(
        "news_id",
        S.category_from_compound("compound").alias("sentiment_category"),
        S.sign_from_compound("compound").alias("sentiment_sign"),
        *S.sentiment_feature_columns(),
        mag.alias("impact_magnitude"),
        S.impact_category(mag).alias("impact_category"),
    )


def tag_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct tickers of dictionary companies named in each article."""
    cur = articles(spark, data_dir, "news_id", "title", "content")
    return tag(cur, dictionary(spark, data_dir))


def tagging_recall_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name of a ticker: the share of the ticker's articles that it finds, and those that no other name finds."""
    names = dictionary(spark, data_dir)
    found = matched_names(articles(spark, data_dir, "news_id", "title", "content"), names)
    aliases = lambda s: F.transform(F.filter("names", lambda m: F.array_contains(m["symbols"], s)), lambda m: m["name"])
    per_article = F.explode(F.transform(tickers(F.col("names")), lambda s: F.struct(s.alias("symbol"), F.array_sort(aliases(s)).alias("aliases"))))
    # Articles are counted for each set of a ticker's names, of which there are few.
    sets = cut_lineage(found.select(per_article.alias("t")).groupBy("t.symbol", "t.aliases").agg(F.count("*").alias("n")))
    totals = sets.groupBy("symbol").agg(F.sum("n").alias("ticker_articles"))
    each = sets.select("symbol", "n", F.explode("aliases").alias("alias"), (F.size("aliases") == 1).alias("alone"))
    per_alias = each.groupBy("symbol", "alias").agg(F.sum("n").alias("alias_articles"), F.sum(F.when(F.col("alone"), F.col("n"))).alias("only_articles"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return names.select("symbol", F.col("name").alias("alias")).join(per_alias, ["symbol", "alias"], "left").join(totals, "symbol", "left").select(
        "symbol", "alias", n("ticker_articles").alias("ticker_articles"), n("alias_articles").alias("alias_articles"),
        (n("alias_articles") / F.col("ticker_articles")).alias("alias_share"), n("only_articles").alias("only_articles"),
    )


def symbols_with_supplied(title="title", content="content", symbol="symbol"):
    return merge_symbol(extract_symbols(article_text(title, content)), symbol)


def article_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-like words of title and body minus common words, plus the supplied ticker."""
    cur = articles(spark, data_dir, "news_id", "title", "content", "symbol")
    return cur.select("news_id", symbols_with_supplied().alias("extracted_symbols"))
