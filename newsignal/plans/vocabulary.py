"""Corpus vocabulary, sequence encoding, labels, term counts and TF-IDF jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.functions import sentiment as S
from newsignal.operators import vocabulary as V
from newsignal.operators.preprocess import add_processed_tokens
from newsignal.plans.common import articles
from newsignal.session import cut_lineage
from newsignal.sources import tables


def processed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(news_id, tokens, processed_content) of every current article."""
    cur = articles(spark, data_dir, "news_id", "content")
    return add_processed_tokens(cur, tables.noun_lemmas(spark, data_dir)).select("news_id", "tokens", "processed_content")


def build_vocabulary(spark: SparkSession, data_dir: str, num_words: int = 20000) -> DataFrame:
    """Word ids for the most frequent corpus words (ids from 2; 1 unknown, 0 padding)."""
    return V.build_vocabulary(processed_docs(spark, data_dir), num_words)


def encode_sequences(spark: SparkSession, data_dir: str, length: int = 200, num_words: int = 20000) -> DataFrame:
    """Fixed-length id sequence of each article's processed text."""
    # Tokens are needed twice (vocabulary, then encoding): computed once.
    docs = cut_lineage(processed_docs(spark, data_dir).select("news_id", "tokens"))
    return V.encode_sequences(docs, V.build_vocabulary(docs, num_words), length)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical indices of sentiment labels and impact categories."""
    cur = articles(spark, data_dir, "news_id", "sentiment", "compound")
    label = S.article_label("sentiment", "compound")
    cat = S.impact_category(S.impact_magnitude("compound"))
    return cur.select(
        "news_id", label.alias("label"), S.label_code(label).alias("sentiment_index"),
        cat.alias("impact_category"), S.impact_index(cat).alias("impact_index"),
    )


def term_counts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Document-term counts over the most frequent non-stop terms."""
    return V.term_counts(processed_docs(spark, data_dir), top)


def tfidf(spark: SparkSession, data_dir: str, top: int = 1000) -> DataFrame:
    """Long-form TF-IDF weights of unigrams and bigrams over the top corpus grams."""
    return V.tfidf(processed_docs(spark, data_dir), top).select("news_id", "term", "weight")


def score_sequences(spark: SparkSession, data_dir: str, make_predict_fn=None, length: int = 200,
                    num_words: int = 20000) -> DataFrame:
    """Sentiment probabilities of padded id sequences from a batch sequence model.

    Without ``make_predict_fn`` the model is a bag-of-ids naive Bayes fitted
    on the articles with a valid vendor label.
    """
    from newsignal.ml import sequences as SQ
    docs = cut_lineage(processed_docs(spark, data_dir).select("news_id", "tokens"))
    vocab = V.build_vocabulary(docs, num_words)
    seqs = V.encode_sequences(docs, vocab, length)
    if make_predict_fn is None:
        labels = articles(spark, data_dir, "news_id", "sentiment").select(
            "news_id", S.label_code(S.normalize_label("sentiment")).alias("code")
        ).where(F.col("code").isNotNull())
        make_predict_fn = SQ.id_bayes_model(SQ.fit_id_bayes(seqs, labels, num_words + 1))
    return SQ.score_sequences(seqs, make_predict_fn, length)
