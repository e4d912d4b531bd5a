"""Corpus jobs: each reads its tables below ``data_dir`` and returns one row for each document, vector or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.llm.embedding_dedup import near_duplicate_vectors
from newsignal.llm.language_id import fit_language_model, identify_language
from newsignal.llm.mixing import mix_sources
from newsignal.llm.ngram_join import ngram_classes
from newsignal.llm.personal_data import KINDS, find_personal_data, train_tagger
from newsignal.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from newsignal.llm.quality_classifier import document_statistics, fit_quality_model, score_quality
from newsignal.llm.quality_rules import apply_quality_rules
from newsignal.llm.substring_dedup import remove_repeated_strings
from newsignal.llm.toxicity import fit_toxicity_model, sample_labels, score_toxicity
from newsignal.llm.url_reputation import UrlRule, judge_urls, page_outcome
from newsignal.llm.vector_codes import compress_vectors
from newsignal.session import materialize
from newsignal.sources.tables import table_path

URL_RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(id_col: str, folds: int) -> Column:
    """Fold of a row by its id, so that the split never moves."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the one of each group to keep."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: documents repeated towards their sources' target weights, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and score of every document in pieces, how clear its segmentation is, and whether decoding gives the text back."""
    vocabulary = load_vocabulary(tokenizer_path())
    encoded = encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, n_best=2)
    second = F.get("others", F.lit(0))
    return decode_pieces(encoded, vocabulary).select(
        "doc_id", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "score",
        second["score"].alias("second_score"), F.xxhash64(second["ids"]).alias("second_ids_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the documents with a language."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(_fold("doc_id", 4) != 2))
    return identify_language(docs, model).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_classes(_table(spark, data_dir, "documents"), n=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = apply_quality_rules(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), F.col("failed").alias("failed_rules"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by URL rules and the reputation of its host."""
    return judge_urls(_table(spark, data_dir, "pages"), page_outcome(F.col("url"), F.col("html")), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    labels = sample_labels(labels.where(_fold("doc_id", 5) != 0))
    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # the texts stay where they are
    scored = score_toxicity(docs, fit_toxicity_model(known))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers of regular forms by kind, and the places of all."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    regular = F.filter("spans", lambda s: s["regular"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(regular, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(regular), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    found = remove_repeated_strings(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, learned from the labels of three of four folds."""
    known = materialize(spark, document_statistics(_table(spark, data_dir, "documents")), "document-statistics")
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2).select("doc_id", "quality")
    scored = score_quality(known, fit_quality_model(known.join(labels, "doc_id")))
    return scored.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding and its squared error, also summed over the embeddings with the same label."""
    found = compress_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    rows = found.rows.select("vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), "error", found.digest().alias("codebooks_sha256"))
    by_label = rows.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
