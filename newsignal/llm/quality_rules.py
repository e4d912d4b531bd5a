"""Quality rules: a table of thresholds compiled into one projection.

Every measure of a text is a built-in expression, so the whole check runs
inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a run; a power of two

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "de", "des", "elle", "est", "et", "la", "le", "les", "que", "une", "pour", "sur",
    "como", "con", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "un", "y",
)


@dataclass(frozen=True)
class Limit:
    """A measure must lie between ``low`` and ``high``, both included; None: no limit."""

    measure: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Limit("n_words", low=20),
    Limit("mean_word_chars", low=2, high=16),
    Limit("symbol_ratio", high=0.1),
    Limit("stop_word_ratio", low=0.02),
    Limit("dup_line_ratio", high=0.3),
    Limit("repeat_word_ratio", high=0.3),
)


def _pair_hashes(hashes: str, apart: int) -> Column:
    """Hash of each element with the one ``apart`` places after it."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + apart)))


def covered_words(runs: Column, window: int) -> Column:
    """How many words lie in the runs of ``window`` words whose hash is in ``runs`` more than once."""
    # A one-element array binds the sorted runs to a variable, so that they are made once.
    found = F.transform(
        F.array(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
        lambda s: F.filter(s, lambda x, j: F.get(s, j - 1)["h"].eqNullSafe(x["h"]) | F.get(s, j + 1)["h"].eqNullSafe(x["h"])),
    )[0]
    return F.aggregate(
        F.sort_array(F.transform(found, lambda x: x["at"])),
        F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measures that a threshold table can name, for each row of ``docs``.

    A null or empty text has no words: its counts and ratios are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        F.col(id_col),
        F.array_remove(F.split(text, WHITE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    # Hashes of single words, then of runs of two, four and eight.
    hashed = parts.withColumn("runs", F.transform("words", lambda w: F.xxhash64(w)))
    for apart in (1, 2, 4):
        hashed = hashed.withColumn("runs", _pair_hashes("runs", apart))
    runs = F.slice("runs", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0)))
    hashed = hashed.withColumn("runs", runs)
    counts = hashed.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(covered_words(F.col("runs"), WINDOW)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return counts.select(
        "*",
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"),
    )


def failed_rules(thresholds: tuple[Limit, ...]) -> Column:
    """Names of the measures outside their limits, in table order."""
    outside = []
    for t in thresholds:
        bad = F.lit(False)
        if t.low is not None:
            bad = bad | (F.col(t.measure) < t.low)
        if t.high is not None:
            bad = bad | (F.col(t.measure) > t.high)
        outside.append(F.when(bad, F.lit(t.measure)))
    return F.array_compact(F.array(*outside)) if outside else F.array().cast("array<string>")


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thresholds: tuple[Limit, ...] = THRESHOLDS) -> DataFrame:
    """The measures of each row of ``docs`` with failed (measures outside their limits) and passed.

    Repeated rows are judged each; columns other than the two named aren't read.
    """
    return text_measures(docs, id_col, text_col).withColumn("failed", failed_rules(thresholds)).withColumn("passed", F.size("failed") == 0)
