"""Text normalisation, tokenisation and pattern extraction as Column expressions.

Single patterns run in the JVM through ``regexp_replace`` / ``regexp_extract_all``.
Cleaning applies several patterns to every text, at which Java's matcher is many
times slower than Python's, so it runs on Arrow batches.  Java's ``\\s`` and ``.``
differ from the usual Unicode text semantics, so white space and line feeds are
spelled out explicitly for it below.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsignal.functions.stopwords import ENGLISH_STOP_WORDS

# Unicode white space: ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, space, NEL, no-break space, Ogham space, the en/em-space block,
# line and paragraph separators, narrow no-break, medium math and ideographic space.
WHITE_SPACE = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Cleaning patterns for Python, whose \s is the white space above; applied in this order to lower-cased text.
URL_PATTERN = re.compile(r"(?:http|www)\S+")
TAG_PATTERN = re.compile(r"<[^\n>]*>")
WIDE_SPACE_PATTERN = re.compile(r"[^\S\x00-\x7f]")
# ASCII white space becomes a space; what is neither that nor a letter is deleted.
TO_SPACE = bytes.maketrans(b"\t\n\x0b\f\r\x1c\x1d\x1e\x1f", b" " * 9)
NON_LETTERS = bytes(c for c in range(128) if not (chr(c).isspace() or "a" <= chr(c) <= "z"))

# Word characters for whole-word rules: Unicode letters, digits and underscore.
WORD_CHARS = r"\p{L}\p{N}_"
# A whole word of one to five ASCII capitals.
SYMBOL_PATTERN = f"(?<![{WORD_CHARS}])[A-Z]{{1,5}}(?![{WORD_CHARS}])"

# Upper-case words that are not tickers.
COMMON_CAPS = (
    "A", "I", "AM", "PM", "CEO", "CFO", "CTO", "COO", "THE", "FOR", "AND", "OR",
    "IT", "IS", "BE",
)

# Financial vocabulary counted as substrings of lower-cased raw text.
FINANCIAL_TERMS = (
    "profit", "loss", "revenue", "earnings", "dividend", "stock", "share",
    "market", "investor", "trading", "growth", "decline", "increase", "decrease",
    "quarterly", "annual", "fiscal",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _letters_only(lowered: str) -> str:
    text = TAG_PATTERN.sub("", URL_PATTERN.sub("", lowered))
    if not text.isascii():
        text = WIDE_SPACE_PATTERN.sub(" ", text)
    words = text.encode("ascii", "ignore").translate(TO_SPACE, NON_LETTERS).split()
    return b" ".join(words).decode("ascii")


@F.arrow_udf(T.StringType())
def _clean_lowered(texts: pa.Array) -> pa.Array:
    return pa.array([_letters_only(t) for t in texts.to_pylist()], pa.string())


def clean_text(text: Column | str) -> Column:
    """Lower-case ASCII words only: URLs, tags, digits and punctuation removed.

    Deletion joins neighbours ('Year-end' -> 'yearend'); a URL inside a tag is
    removed first, so the tag remainder survives as words.  Null gives ''.
    """
    return _clean_lowered(F.lower(F.coalesce(_col(text), F.lit(""))))


def clean_tokens(text: Column | str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Words of the cleaned text without stop words, in order with repeats; no words for null."""
    dropped = frozenset(stop_words)

    @F.arrow_udf(T.StringType())
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join([w for w in _letters_only(t).split() if w not in dropped]) for t in texts.to_pylist()], pa.string())

    return F.array_remove(F.split(kept(F.lower(F.coalesce(_col(text), F.lit("")))), " "), "")


def article_text(title: Column | str = "title", content: Column | str = "content") -> Column:
    """Title, a space, then content; nulls read as ''."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(content), F.lit("")))


def symbol_candidates(text: Column | str) -> Column:
    """Every whole word of 1-5 ASCII capitals, in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(SYMBOL_PATTERN), 0)


def extract_symbols(text: Column | str) -> Column:
    """Ticker-like words minus common upper-case words."""
    common = list(COMMON_CAPS)
    return F.filter(symbol_candidates(text), lambda s: ~s.isin(common))


def normalize_ticker(symbol: Column | str) -> Column:
    """Trim and upper-case a ticker; '' becomes null."""
    return F.nullif(F.upper(F.trim(_col(symbol))), F.lit(""))


def merge_symbol(symbols: Column | str, supplied: Column | str) -> Column:
    """Append the supplied ticker (trimmed, upper-cased) when non-empty and absent."""
    s = _col(symbols)
    t = normalize_ticker(supplied)
    return F.when(t.isNull() | F.array_contains(s, t), s).otherwise(F.array_append(s, t))


def substring_count(lowered: Column, term: str) -> Column:
    """Non-overlapping occurrences of ``term`` in ``lowered`` (0 for null)."""
    s = F.coalesce(lowered, F.lit(""))
    return ((F.length(s) - F.length(F.replace(s, F.lit(term), F.lit("")))) / F.lit(len(term))).cast("int")


def financial_term_columns(content: Column | str, terms: Sequence[str] = FINANCIAL_TERMS) -> list[Column]:
    """``<term>_count`` columns over lower-cased raw text, then their total."""
    lowered = F.lower(_col(content))
    counts = [substring_count(lowered, t).alias(f"{t}_count") for t in terms]
    total = sum((substring_count(lowered, t) for t in terms), F.lit(0)).cast("int")
    return counts + [total.alias("financial_terms_count")]


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def clean_field(c: Column | str) -> Column:
    """Trimmed (Unicode white space) text with '' as null; case kept."""
    return F.nullif(trim_unicode(c), F.lit(""))
