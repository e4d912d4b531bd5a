"""Article text preprocessing: clean, tokenize, drop stop words, lemmatize."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsignal.functions.stopwords import ENGLISH_STOP_WORDS
from newsignal.functions.text import clean_tokens

# Lexicon entries in one part of the lookup; a part is searched from end to end.
PART_SIZE = 16


def filtered_tokens(text: Column | str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    return clean_tokens(text, stop_words)


def lemmatize_inline(tokens: Column, pairs: list[tuple[str, str]]) -> Column:
    """Replace listed words by their lemmas: a hashed membership test, then a lookup in the word's own part."""
    n = max(1, len(pairs) // PART_SIZE)
    parts: list[list[str]] = [[] for _ in range(n)]
    for word, lemma in pairs:
        parts[zlib.crc32(word.encode()) % n] += [word, lemma]
    maps = F.array(*[F.create_map(*map(F.lit, p)).cast("map<string,string>") for p in parts])
    words = [w for w, _ in pairs]
    return F.transform(
        tokens, lambda t: F.when(t.isin(words), F.try_element_at(F.get(maps, (F.crc32(t) % n).cast("int")), t)).otherwise(t)
    )


def lexicon_pairs(lemmas: DataFrame) -> list[tuple[str, str]]:
    """The lexicon as (word, lemma) pairs, the first lemma of each word; its size is that of a language's irregular forms."""
    rows = lemmas.where("word is not null and lemma is not null").groupBy("word").agg(F.min("lemma").alias("lemma")).collect()
    return sorted((r["word"], r["lemma"]) for r in rows)


def add_processed_tokens(
    articles: DataFrame,
    lemmas: DataFrame,
    text_col: str = "content",
    stop_words: Sequence[str] = ENGLISH_STOP_WORDS,
    out: str = "tokens",
) -> DataFrame:
    """Add ``tokens`` (cleaned, stop words removed, lemmatized) and ``processed_content``."""
    pairs = lexicon_pairs(lemmas)
    toks = filtered_tokens(F.col(text_col), stop_words)
    df = articles.withColumn(out, lemmatize_inline(toks, pairs))
    return df.withColumn("processed_content", F.array_join(out, " "))


def apply_frozen_lemmas(tokens: Column, pairs: list[tuple[str, str]]) -> Column:
    """Lemmatize with a frozen (word, lemma) list, for stateless streaming scoring."""
    return lemmatize_inline(tokens, pairs)
