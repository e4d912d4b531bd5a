"""Periodic runs: stretches of words that repeat with a fixed period.

In a run of period q, words q apart are equal, so the text matches itself on
the diagonal of lag q.  A run is long enough that this match holds a certain
number of words: the least overlap that its lag guarantees.

1. Lags are searched in tiers that double.  Word n-grams of half the guaranteed
   overlap are indexed; every run then has a whole n-gram at a multiple of that
   length which occurs again one lag later.
2. Such pairs of occurrences are extended along their diagonal, in both
   directions.  What a lag has covered so far isn't extended again, nor are
   pairs inside a run whose period divides the lag.

Only n-grams that occur again go on to the next tier, so ordinary prose is done
after one or two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MIN_WORDS = 12
BATCH_WORDS = 400_000

RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])


def _longer(grams: np.ndarray, by: int) -> np.ndarray:
    """Numbers of the n-grams made of those at each place and ``by`` places later; -1 for those that occur once."""
    left, right = grams[: len(grams) - by], grams[by:]
    live = (left >= 0) & (right >= 0)
    names = pd.factorize(left[live] * (int(grams.max(initial=0)) + 1) + right[live])[0]
    out = np.full(len(left), -1)
    out[live] = np.where(np.bincount(names)[names] > 1, names, -1)
    return out


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, in the direction of ``step``, equal those ``lag`` words later."""
    done, width = 0, 32
    limit = len(words) - lag - at if step > 0 else at + 1
    while done < limit:
        width = min(width, limit - done)
        lo = at + done if step > 0 else at - done - width + 1
        same = (words[lo : lo + width] == words[lo + lag : lo + lag + width])[::step]
        if not same.all():
            return done + int(same.argmin())
        done, width = done + width, 2 * width
    return done


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``words`` (int64), by start and period.

    A run has at least ``min_words`` words and two whole periods, and can't be
    made longer at either end.
    """
    n = len(words)
    runs: dict[tuple[int, int], int] = {}
    covered = np.zeros((2, n), np.int64)  # end and period of a run around each word
    low, high, size, grams = 1, min_words, 1, words
    k = ((min_words + 1) // 2 + 1) // 2
    while low <= n // 2 and (grams >= 0).any():
        while size < k:  # from two shorter ones that may overlap
            more = min(size, k - size)
            grams, size = _longer(grams, more), size + more
        live = np.flatnonzero(grams >= 0)
        keys = np.sort(grams[live] * n + live)
        at = live[live % k == 0]
        first = np.searchsorted(keys, grams[at] * n + np.minimum(at + low, n))
        last = np.searchsorted(keys, grams[at] * n + np.minimum(at + high, n))
        count = np.maximum(last - first, 0)
        seeds = np.repeat(at, count)
        lags = keys[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())] % n - seeds
        end, period = covered[:, seeds]
        fresh = (seeds + lags + k > end) | (lags % np.maximum(period, 1) > 0)
        seeds, lags = seeds[fresh], lags[fresh]
        order = np.lexsort((seeds, lags))
        furthest: dict[int, int] = {}
        found = []
        for lag, seed in zip(lags[order].tolist(), seeds[order].tolist(), strict=True):
            if seed < furthest.get(lag, 0):
                continue
            start = seed + 1 - _reach(words, seed, lag, -1)
            furthest[lag] = stop = seed + _reach(words, seed, lag, 1)
            length = stop - start + lag
            # A run with a smaller period that divides this one has the same ends and came first.
            if length >= max(min_words, 2 * lag) and (start, length) not in runs:
                runs[start, length] = lag
                found.append((start + length, start, lag))
        for stop, start, lag in sorted(found):
            covered[:, start:stop] = [[stop], [lag]]
        low, high = high, 2 * high
        k = (low + 1) // 2
    return sorted(((s, m, p) for (s, m), p in runs.items()), key=lambda r: (r[0], r[2]))


def _split(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The texts' words, in groups of some 100,000."""
    group, n = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").split())  # at bytes 9 to 13 and 32
        n += len(group[-1]) + 1
        if n >= BATCH_WORDS:
            yield group
            group, n = [], 0
    if group:
        yield group


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``id_col``, n_words, runs (start, length, period) and collapsed for each row of ``docs``.

    Words are separated by ASCII white space and numbered from 0; runs are
    listed by start, then period.  ``collapsed`` is the text with one space
    between words and only the first period of every run.  Null and empty texts
    have no words and an empty ``collapsed``.  Repeated rows are treated each;
    other columns aren't read.
    """
    kind = docs.schema[id_col]
    schema = T.StructType([kind, T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    runs_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN.fields]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in _split(batch.column(1).to_pylist()):
                sizes = np.array([len(w) for w in group])
                starts = np.cumsum(sizes + 1) - sizes - 1
                # All texts of the group in a row, each followed by a word of its own, which ends every run.
                ids = np.empty(int(sizes.sum()) + len(group), np.int64)
                ends = np.zeros(len(ids), bool)
                ends[starts + sizes] = True
                names, kinds = pd.factorize(np.array([w for words in group for w in words], object))
                ids[~ends], ids[ends] = names, len(kinds) + np.arange(len(group))
                runs: list[list[dict]] = [[] for _ in group]
                drop: dict[int, np.ndarray] = {}
                for start, length, period in find_runs(ids, min_words):
                    d = int(np.searchsorted(starts, start, "right")) - 1
                    at = start - int(starts[d])
                    runs[d].append({"start": at, "length": length, "period": period})
                    drop.setdefault(d, np.zeros(sizes[d], bool))[at + period : at + length] = True
                kept = [[w for w, x in zip(words, drop[d].tolist(), strict=True) if not x] if d in drop else words for d, words in enumerate(group)]
                texts = pa.array([b" ".join(w) for w in kept], pa.binary()).cast(pa.string())
                columns = [batch.column(0)[done : done + len(group)], pa.array(sizes, pa.int64()), pa.array(runs, runs_type), texts]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                done += len(group)

    return docs.select(id_col, text_col).mapInArrow(search, schema)
