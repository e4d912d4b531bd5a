"""From raw documents to encoded training examples, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what goes on; ``run``
stores the result of each stage before the next one reads it, so that a stage
that fails can't cost the work of those before.

Documents without a text, or with a blank one, have no language and leave at the
first stage; very long ones are treated whole.  An empty table gives an empty
result.  Columns beyond those that a stage is about pass through it unchanged,
whatever their names; the last stage returns ids, source, language and the pieces only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsignal.llm.language_id import fit_language_model, identify_language
from newsignal.llm.mixing import mix_sources
from newsignal.llm.ngram_join import ngram_classes
from newsignal.llm.personal_data import find_personal_data, mask_personal_data, train_tagger
from newsignal.llm.pieces import encode_pieces, load_vocabulary
from newsignal.llm.queries import tokenizer_path
from newsignal.session import cut_lineage, materialize
from newsignal.sources.tables import table_path

# Of 51,282 labelled texts, 17 miss their language's average log-probability by more
# than 1.5, one by more than 2.5 (a few words beside a long key) and none by more than
# 3; Finnish, Polish and Russian sentences do, with English, German, French and Spanish known.
MAX_MISFIT = 3.0


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its own columns called ``names`` renamed, as an operator adds columns of these names, and how to get all columns back."""
    moved = {c: f"__own_{c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(moved), [F.col(f"`{moved.get(c, c)}`").alias(c) for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with that language; texts that fit none or have no letter go."""
    free, own = _set_aside(docs, "lang_pred", "score")
    found = identify_language(free, fit_language_model(docs), keep=tuple(free.columns), max_misfit=MAX_MISFIT)
    return found.where("lang_pred <> 'und'").withColumn("lang", F.col("lang_pred")).select(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles.

    Of rows with the same id and text one stays, and so does one of equal texts
    without an id; those aren't compared with other texts.
    """
    classes = ngram_classes(docs, n=5, percent=80).where("doc_id is not null")
    ids = cut_lineage(
        classes.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("n")).where("copy or n > 1")
    )
    single = docs.where("doc_id is not null").join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Only rows that can have an equal one are compared by text.
    repeated = docs.join(ids.where("not copy").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return single.unionByName(repeated.unionByName(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"]))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data."""
    free, own = _set_aside(docs, "spans")
    masked = mask_personal_data(find_personal_data(free, train_tagger(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(own)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    free, own = _set_aside(docs, "mix_copy", "mix_order")
    return mix_sources(free).select(own)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, for training, with the second-best segmentation so that training can vary between them."""
    encoded = encode_pieces(docs.select("doc_id", "source", "lang", "text"), load_vocabulary(tokenizer_path()), n_best=2)
    return encoded.select("doc_id", "source", "lang", "ids", "score", "others")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
