"""Corpus vocabularies, id sequences, term counts and TF-IDF in long form.

Vocabularies are bounded by a parameter (``num_words``, ``top``), so after
the corpus-wide count (partial aggregation, one shuffle on the term) they
are small enough to broadcast to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsignal.functions.stopwords import ENGLISH_STOP_WORDS
from newsignal.session import cut_lineage


def corpus_counts(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Per distinct token: total occurrences and number of articles containing it.

    Counts are first reduced per (article, token) -- no shuffle, as tokens
    come from articles already partitioned by news_id -- then per token.
    """
    per_doc = tokens.groupBy("news_id", token_col).agg(F.count(F.lit(1)).alias("tf"))
    return per_doc.groupBy(token_col).agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))


def top_terms(counts: DataFrame, k: int, term: str, count: str = "total", id_col: str = "term_index", first_id: int = 0) -> DataFrame:
    """The ``k`` most frequent terms (ties by term) with consecutive ids."""
    order = [F.col(count).desc(), F.col(term).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(id_col, (F.row_number().over(Window.orderBy(*order)) - 1 + first_id).cast("int"))


def build_vocabulary(docs: DataFrame, num_words: int = 20000) -> DataFrame:
    """(word, word_id, word_count) for the num_words - 1 most frequent words; ids from 2."""
    words = docs.select("news_id", F.explode("tokens").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    vocab = top_terms(counts, num_words - 1, "word", "word_count", "word_id", first_id=2)
    return vocab.select("word", "word_id", "word_count")


def encode_sequences(docs: DataFrame, vocab: DataFrame, length: int = 200) -> DataFrame:
    """Id sequence per article: first ``length`` tokens, unknown 1, right-padded with 0.

    Only the first ``length`` tokens are looked up; the lookup is a broadcast
    join against the vocabulary (bounded by num_words), and the ids are
    re-assembled per article without a shuffle (rows stay partitioned by news_id).
    """
    first = docs.select("news_id", F.slice("tokens", 1, length).alias("t"))
    exploded = first.select("news_id", F.posexplode_outer("t").alias("pos", "word"))
    ids = exploded.join(F.broadcast(vocab.select("word", "word_id")), "word", "left")
    seq = ids.groupBy("news_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", F.coalesce("word_id", F.lit(1)).alias("id"))))
        ).alias("_s")
    )
    body = F.transform("_s", lambda s: s["id"])
    padded = F.concat(body, F.array_repeat(F.lit(0), F.lit(length) - F.size(body)))
    return seq.select("news_id", padded.cast("array<int>").alias("sequence"))


def vector_terms(processed: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Runs of 2+ word characters, lower-cased, minus stop words."""
    words = list(stop_words)
    runs = F.regexp_extract_all(F.lower(processed), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
    return F.filter(runs, lambda t: ~t.isin(words))


def with_bigrams(terms: Column) -> Column:
    """Unigrams followed by adjacent pairs joined by one space."""

    def extended(t: Column) -> Column:
        n = F.greatest(F.size(t) - 1, F.lit(0))
        return F.concat(t, F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b)))

    # A one-element array binds the terms to a variable, so that the text is cut once.
    return F.transform(F.array(terms), extended)[0]


def _counts_of_top(docs: DataFrame, terms: Column, top: int) -> tuple[DataFrame, DataFrame]:
    """(news_id, term, term_index, tf) over the ``top`` most frequent terms, and (term, term_index, df).

    Each article's terms are stored first, so that its text is cleaned and cut
    once, for the vocabulary and for the counts.  Terms outside the vocabulary are
    dropped as they leave their article.
    """
    listed = cut_lineage(docs.select("news_id", terms.alias("terms")))
    totals = listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    vocab = F.broadcast(top_terms(totals, top, "term").select("term", "term_index"))
    known = listed.select("news_id", F.explode("terms").alias("term")).join(vocab, "term")
    per_doc = cut_lineage(known.groupBy("news_id", "term", "term_index").agg(F.count(F.lit(1)).cast("int").alias("tf")))
    return per_doc, per_doc.groupBy("term", "term_index").agg(F.count(F.lit(1)).alias("df"))


def term_counts(docs: DataFrame, top: int = 100) -> DataFrame:
    """(news_id, term, count) over the ``top`` most frequent terms, count > 0."""
    per_doc, _ = _counts_of_top(docs, vector_terms(F.col("processed_content")), top)
    return per_doc.select("news_id", "term", F.col("tf").alias("count"))


def inverse_frequencies(vocab: DataFrame, docs: DataFrame) -> DataFrame:
    """(term, term_index, idf) of a vocabulary with document frequencies ``df`` in ``docs``, smoothed."""
    n = docs.agg(F.count(F.lit(1)).alias("_n"))
    return vocab.crossJoin(n).select("term", "term_index", (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf"))


def normalised_weights(per_doc: DataFrame, idf: DataFrame) -> DataFrame:
    """(news_id, term, term_index, weight): counts ``tf`` times ``idf``, with length 1 for each article."""
    raw = per_doc.select("news_id", "term", "tf").join(F.broadcast(idf), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("news_id")))
    return raw.select("news_id", "term", "term_index", (F.col("raw") / norm).alias("weight"))


def fit_tfidf(docs: DataFrame, top: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The vocabulary of the ``top`` most frequent uni- and bigrams with their idf, and the weights of ``docs``."""
    per_doc, vocab = _counts_of_top(docs, with_bigrams(vector_terms(F.col("processed_content"))), top)
    idf = inverse_frequencies(vocab, docs)
    return idf, normalised_weights(per_doc, idf)


def tfidf(docs: DataFrame, top: int = 1000) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF of unigrams and bigrams over the top grams, long form.

    Also returns ``term_index`` (0-based vocabulary position) for matrix use.
    """
    return fit_tfidf(docs, top)[1]


def apply_tfidf(docs: DataFrame, idf: DataFrame) -> DataFrame:
    """Weights of other articles in a fitted vocabulary; grams that it lacks don't count."""
    grams = docs.select("news_id", F.explode(with_bigrams(vector_terms(F.col("processed_content")))).alias("term"))
    known = grams.join(F.broadcast(idf.select("term")), "term").groupBy("news_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    return normalised_weights(known, idf)
