"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become code points, letters in lower case and anything else a space.
Every run of one to three characters with a letter in it is hashed into a
fixed number of buckets; a language's log-probabilities of the buckets are one
column of a small matrix that is shipped to all tasks, and a text's score is
the sum of its n-grams' rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsignal.llm.buffers import slices, text_bytes

ORDERS = (1, 2, 3)
UNDETERMINED = "und"
_TABLE = 0x3000


@dataclass
class LanguageModel:
    """``log_p`` has a row for each bucket and a last row of zeros for n-grams that don't count."""

    languages: list[str]
    log_prior: np.ndarray
    log_p: np.ndarray

    @property
    def buckets(self) -> int:
        return len(self.log_p) - 1


def _lower(c: str) -> str:
    return c.lower() if len(c.lower()) == 1 else c


# Lower-case code point of every letter below _TABLE; 32 for other characters.
_LETTERS = np.array([ord(_lower(chr(i))) if chr(i).isalpha() else 32 for i in range(_TABLE)], np.uint32)


def _code_points(data: np.ndarray) -> np.ndarray:
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32)
    high = points >= _TABLE
    out = _LETTERS[np.where(high, 32, points)]
    if high.any():
        kinds, where = np.unique(points[high], return_inverse=True)
        out[high] = np.array([k if chr(k).isalpha() else 32 for k in kinds.tolist()], np.uint32)[where]
    return out


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Character offsets of the texts, the bucket of the n-gram at each character for each order, and the n-grams per text.

    N-grams without a letter, or over the end of a text, get bucket ``buckets``.
    """
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = _code_points(data)
    n, letter = len(points), points != 32
    out, counts = [], np.zeros(len(offsets) - 1, np.int64)
    h, some = np.zeros(n, np.uint32), np.zeros(n, bool)
    for k in range(1, min(n, max(ORDERS)) + 1):
        h[: n - k + 1] = h[: n - k + 1] * np.uint32(0x01000193) + points[k - 1 :]
        some[: n - k + 1] |= letter[k - 1 :]
        for end in ends[1:]:
            some[max(0, end - k + 1) : end] = False
        if k in ORDERS:
            mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(k)
            out.append(np.where(some, (mixed ^ (mixed >> np.uint32(13))) % np.uint32(buckets), np.uint32(buckets)))
            total = np.concatenate([[0], np.cumsum(some)])
            counts += total[ends[1:]] - total[ends[:-1]]
    return ends, out, counts


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", buckets: int = 1 << 15, max_docs: int = 20_000, id_col: str = "doc_id", max_languages: int = 2000
) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    At most about ``max_docs`` documents are read, the same number of each
    language where there are enough, chosen by a hash of id and text; more change
    a matrix of this size little.  Every language is learned; a matrix of more than
    ``max_languages`` would be too large to ship, so that is an error.  Without any
    labelled row the model knows no language and finds every text undetermined.
    """
    seen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in seen.groupBy("lang").count().limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages in column {lang_col}")
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((buckets + 1, 0), np.float32))
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_docs / len(sizes) / n))]), F.col("lang")
    )
    picked = seen.where((F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / (1 << 20)) < share).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), buckets + 1), np.int64)
        for batch in batches:
            langs = np.searchsorted(languages, batch.column(1).to_pylist())
            for lo, hi, data, offsets in slices(*text_bytes(batch.column(0))):
                ends, grams, _ = ngram_buckets(data, offsets, buckets)
                owner = np.repeat(langs[lo:hi], np.diff(ends))
                for g in grams:
                    total += np.bincount(owner * (buckets + 1) + g, minlength=total.size).reshape(total.shape)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    parts = picked.repartition(12).mapInArrow(count, "counts binary").collect()
    counts = sum(np.frombuffer(r.counts, np.int64).reshape(len(languages), -1) for r in parts)[:, :buckets] + 0.5
    log_p = np.zeros((buckets + 1, len(languages)), np.float32)
    log_p[:buckets] = np.log(counts / counts.sum(1, keepdims=True)).T
    n = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(n / n.sum()), log_p)


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text", evidence: int = 40, max_misfit: float | None = None
) -> DataFrame:
    """The columns ``keep`` with lang_pred and score for each row of ``docs``, from its whole text.

    The score is the posterior of the best language, with the text's n-grams
    weighed as ``evidence`` of them, so that it stays informative for long
    texts.  Null texts and texts without a letter get ``und`` and 0.  Repeated
    rows are scored each; other columns aren't read.

    With ``max_misfit``, so do texts that fit no language of the model: their
    n-grams' average log-probability is lower than the best language's own
    average by more than that, plus two standard errors for short texts.
    """
    p = np.exp(model.log_p[:-1].astype(np.float64))
    p -= p.min(0)  # shares of the n-grams seen, without the smoothing
    p /= np.maximum(p.sum(0), 1e-300)
    usual = (p * model.log_p[:-1]).sum(0)
    spread = np.sqrt((p * (model.log_p[:-1] - usual) ** 2).sum(0))
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    read = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = T.StructType([*read.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, top = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for lo, hi, data, offsets in slices(*text_bytes(batch.column(len(keep)))):
                ends, grams, counts = ngram_buckets(data, offsets, model.buckets)
                full = np.flatnonzero(counts)
                if not len(full) or not model.languages:
                    continue
                filled = np.flatnonzero(np.diff(ends))
                total = np.zeros((hi - lo, len(model.languages)))
                for g in grams:
                    total[filled] += np.add.reduceat(model.log_p[g], ends[filled], axis=0, dtype=np.float64)
                x = total[full] * np.minimum(1, evidence / counts[full])[:, None] + model.log_prior
                p = np.exp(x - x.max(1, keepdims=True))
                own, sure = p.argmax(1), p.max(1) / p.sum(1)
                if max_misfit is not None:
                    misfit = usual[own] - total[full, own] / counts[full]
                    foreign = misfit > max_misfit + 2 * spread[own] / np.sqrt(counts[full])
                    own, sure = np.where(foreign, len(names) - 1, own), np.where(foreign, 0.0, sure)
                best[lo + full], top[lo + full] = own, sure
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(names[best], pa.string()), pa.array(top)], schema.names)

    return read.mapInArrow(score, schema)
