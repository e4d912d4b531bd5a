"""Company tagging: which dictionary companies does an article name?

Rule: a dictionary name matches where it occurs exactly, case-sensitive,
with no letter, digit or underscore just before or after it.  Scanning left to right,
the longest name at each position wins and matches do not overlap.

Text is cut into maximal runs of word and non-word characters.  A name is its
*core* (first to last word run) plus an optional non-word head and tail.  Each
word run is looked up among the names' first runs, candidates are verified by
the runs that follow, and the leftmost longest ones are kept.

A dictionary of up to ``INDEX_MAX_NAMES`` names is shipped to the tasks: each
tags the articles that it holds, in one pass over their words, in batch jobs and
streams alike.  A larger one is joined to the articles' word runs, each
of which takes along no more than the runs that the longest name needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsignal.functions.text import WORD_CHARS, article_text, normalize_ticker, trim_unicode

RUN_PATTERN = f"[{WORD_CHARS}]+|[^{WORD_CHARS}]+"
WORD_RUN = f"^[{WORD_CHARS}]"

# Dictionaries up to this many distinct names are shipped to the tasks.
INDEX_MAX_NAMES = 20_000

MATCHES = "array<struct<name:string,symbols:array<string>>>"
WORD, WORDS = re.compile(r"\w"), re.compile(r"\w+")
WORD_OR_SPACE = bytes(c if chr(c).isalnum() or c == ord("_") else ord(" ") for c in range(128)) + bytes(range(128, 256))


def company_dictionary(companies: DataFrame) -> DataFrame:
    """Clean (name, symbol) pairs: trimmed name, trimmed upper-cased ticker, no empties."""
    return (
        companies.select(
            F.nullif(trim_unicode("name"), F.lit("")).alias("name"),
            normalize_ticker("symbol").alias("symbol"),
        )
        .where(F.col("name").isNotNull() & F.col("symbol").isNotNull())
        .distinct()
    )


def name_patterns(dictionary: DataFrame) -> DataFrame:
    """One row per distinct name: first word run, core runs, head, tail and tickers."""
    runs = F.regexp_extract_all(F.col("name"), F.lit(RUN_PATTERN), 0)
    named = dictionary.groupBy("name").agg(F.array_sort(F.collect_set("symbol")).alias("symbols"))
    named = named.withColumn("runs", runs)
    has_head = ~F.element_at("runs", 1).rlike(WORD_RUN)
    has_tail = ~F.element_at("runs", -1).rlike(WORD_RUN)
    n = F.size("runs")
    start = F.when(has_head, 2).otherwise(1)
    stop = F.when(has_tail & (n > 1), n - 1).otherwise(n)
    core_runs = F.slice("runs", start, stop - start + 1)
    return (
        named.select(
            "name",
            "symbols",
            F.when(has_head, F.element_at("runs", 1)).otherwise(F.lit("")).alias("head"),
            F.when(has_tail & (n > 1), F.element_at("runs", -1)).otherwise(F.lit("")).alias("tail"),
            core_runs.alias("core_runs"),
        )
        .where(F.exists("core_runs", lambda r: r.rlike(WORD_RUN)))
        .select(
            "name", "symbols", "head", "tail",
            F.element_at("core_runs", 1).alias("first_run"),
            F.size("core_runs").alias("core_len"),
            F.array_join("core_runs", "").alias("core"),
            F.length("name").alias("name_len"),
        )
    )


def _is_match(p: Column, before: Column, runs: Column, at_start: Column, at_end: Column) -> Column:
    """Whether the name pattern ``p`` matches where ``runs`` begins.

    ``runs`` holds at least the name's core and the run after it, if there is
    one; ``at_start`` and ``at_end`` tell whether the run before the core is the
    text's first, and the one after it the last.
    """
    after = F.get(runs, p["core_len"])
    core_ok = F.array_join(F.slice(runs, F.lit(1), p["core_len"]), "") == p["core"]
    # A head or tail must not be cut out of a longer run, save at the ends of the text.
    tail_ok = (p["tail"] == "") | (after.startswith(p["tail"]) & ((F.length(after) > F.length(p["tail"])) | at_end))
    head_ok = (p["head"] == "") | (before.endswith(p["head"]) & ((F.length(before) > F.length(p["head"])) | at_start))
    return core_ok & F.coalesce(tail_ok, F.lit(False)) & F.coalesce(head_ok, F.lit(False))


def _hit(p: Column, i: Column) -> Column:
    """A match of ``p`` whose core begins at run ``i``: its place in half runs, so that a head or tail owns part of a neighbour run."""
    start = 2 * i - F.when(p["head"] != "", 1).otherwise(0)
    end = 2 * (i + p["core_len"] - 1) + F.when(p["tail"] != "", 1).otherwise(0)
    return F.struct(start.alias("start"), (-end).alias("neg_end"), (-p["name_len"]).alias("neg_len"), p["name"].alias("name"), p["symbols"].alias("symbols"))


def _kept(hits: Column) -> Column:
    """Distinct names, with their tickers, of the leftmost, then longest of ``hits`` that don't overlap."""
    init = F.struct(F.lit(-2).alias("last_end"), F.array().cast(MATCHES).alias("kept"))
    return F.aggregate(
        F.array_sort(hits),
        init,
        lambda acc, m: F.when(
            m["start"] > acc["last_end"],
            F.struct((-m["neg_end"]).alias("last_end"), F.array_union(acc["kept"], F.array(F.struct(m["name"].alias("name"), m["symbols"].alias("symbols")))).alias("kept")),
        ).otherwise(acc),
        lambda acc: acc["kept"],
    )


def tickers(names: Column) -> Column:
    """Sorted distinct tickers of matched names."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(names, lambda m: m["symbols"]))))


@dataclass(frozen=True)
class NameIndex:
    """Name patterns by their first run, in the order in which they are tried there."""

    patterns: dict[str, list[tuple]]  # (core, head, tail, (name, symbols))

    def names_in(self, text: str) -> list[dict]:
        """Distinct names, with their tickers, of the leftmost, then longest matches in ``text`` that don't overlap."""
        found, end = {}, 0
        for start, first_run in sorted((i, w) for w in self.patterns.keys() & _words(text) for i in _places(w, text)):
            for core, head, tail, name in self.patterns[first_run] if start >= end else ():
                stop = start + len(core)
                if text.startswith(core, start) and not WORD.match(text, stop) and _has_edges(text, start, stop, head, tail):
                    found[name], end = None, stop
                    break
        return [{"name": name, "symbols": symbols} for name, symbols in found]

    def matches(self, text: Column) -> Column:
        """(name, symbols) of each name that ``text`` mentions, by first mention."""

        @F.arrow_udf(MATCHES)
        def names(texts: pa.Array) -> pa.Array:
            found = [self.names_in(t.decode("utf-8", "replace")) for t in texts.to_pylist()]
            return pa.array(found, pa.list_(pa.struct({"name": pa.string(), "symbols": pa.list_(pa.string())})))

        return names(text.cast("binary"))


def _words(text: str) -> set[str]:
    """All word runs of ``text``, beside some longer pieces around characters outside ASCII.

    ASCII is cut by a table of its characters, which is many times faster than a pattern.
    """
    pieces = set(text.encode().translate(WORD_OR_SPACE).decode().split())
    return pieces.union(WORDS.findall(" ".join(p for p in pieces if not p.isascii())))


def _places(word: str, text: str) -> Iterator[int]:
    """Where ``word`` stands as a whole word run."""
    i = text.find(word)
    while i >= 0:
        if not (i and WORD.match(text[i - 1])) and not WORD.match(text, i + len(word)):
            yield i
        i = text.find(word, i + 1)


def _has_edges(text: str, start: int, stop: int, head: str, tail: str) -> bool:
    """Whether ``head`` and ``tail`` stand around a core, and no word character next to them."""
    before, after = start - len(head), stop + len(tail)
    head_ok = not head or (text.endswith(head, 0, start) and not (before and WORD.match(text[before - 1])))
    return head_ok and (not tail or (text.startswith(tail, stop) and not WORD.match(text, after)))


def name_index(dictionary: DataFrame, max_names: int | None = INDEX_MAX_NAMES) -> NameIndex | None:
    """Index of the dictionary's names; None if there are more than ``max_names`` (itself None: no limit)."""
    patterns = name_patterns(dictionary)
    rows = (patterns if max_names is None else patterns.limit(max_names + 1)).collect()
    if max_names is not None and len(rows) > max_names:
        return None
    index: dict[str, list[tuple]] = {}
    # Of names that start at the same word, one with a head starts first; then the longest counts.
    for r in sorted(rows, key=lambda r: (r.head == "", -r.core_len, r.tail == "", -r.name_len, r.name)):
        index.setdefault(r.first_run, []).append((r.core, r.head, r.tail, (r.name, tuple(r.symbols))))
    return NameIndex(index)


def _joined_matches(articles: DataFrame, dictionary: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """(news_id, *carry, names) of the articles that mention a company, by a join of word runs with the names' first runs."""
    patterns = name_patterns(dictionary).select(F.struct("*").alias("p"))
    longest = F.lit(patterns.agg(F.max("p.core_len")).first()[0] or 0)
    runs = F.regexp_extract_all(article_text("title", "content"), F.lit(RUN_PATTERN), 0)
    around = lambda rs: F.transform(rs, lambda r, i: F.struct(i.alias("i"), F.get(rs, i - 1).alias("before"), F.slice(rs, i + 1, longest + 1).alias("runs"), F.size(rs).alias("n")))
    probes = articles.select("news_id", *carry, F.explode(F.transform(F.array(runs), around)[0]).alias("at"))
    # Names start with a word; the spaces between words would be the hottest keys of the join.
    probes = probes.where(F.get("at.runs", F.lit(0)).rlike(WORD_RUN))
    found = probes.join(patterns, F.get("at.runs", F.lit(0)) == F.col("p.first_run"))
    p, i = F.col("p"), F.col("at.i")
    found = found.where(_is_match(p, F.col("at.before"), F.col("at.runs"), i == 1, i + p["core_len"] == F.col("at.n") - 1))
    return found.groupBy("news_id", *carry).agg(_kept(F.collect_list(_hit(p, i))).alias("names"))


def matched_names(articles: DataFrame, dictionary: DataFrame, carry: tuple[str, ...] = (), max_indexed: int = INDEX_MAX_NAMES) -> DataFrame:
    """(news_id, *carry, names) of all articles that mention a company; names are (name, symbols) by first mention.

    Articles without a mention may be there too, with no names: a filter on the
    names would be moved below them, and every text would be searched twice.
    ``carry`` columns are per-article attributes passed through, so callers need
    no join back to the articles.
    """
    index = name_index(dictionary, max_indexed)
    if index is None:
        return _joined_matches(articles, dictionary, carry)
    return articles.select("news_id", *carry, index.matches(article_text("title", "content")).alias("names"))


def tag_companies(articles: DataFrame, dictionary: DataFrame, max_indexed: int = INDEX_MAX_NAMES) -> DataFrame:
    """(news_id, mentioned_companies) for every article; [] when none is named."""
    index = name_index(dictionary, max_indexed)
    if index is not None:
        return articles.select("news_id", tickers(index.matches(article_text("title", "content"))).alias("mentioned_companies"))
    tagged = _joined_matches(articles, dictionary, ()).select("news_id", tickers(F.col("names")).alias("mentioned_companies"))
    return articles.select("news_id").join(tagged, "news_id", "left").select(
        "news_id", F.coalesce("mentioned_companies", F.array().cast("array<string>")).alias("mentioned_companies")
    )


def mention_pairs(articles: DataFrame, dictionary: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (news_id, symbol, *carry) the article mentions; articles without mentions add nothing."""
    return matched_names(articles, dictionary, carry).select(
        "news_id", F.explode(tickers(F.col("names"))).alias("symbol"), *carry
    )
