"""Toxicity: a word classifier trained with a counterfactual penalty.

Logistic regression over the words that tell the two classes apart.  Labelled
texts that name a group of people are copied with the name swapped for others
of its kind, and differences between the scores of such copies are penalised:
the names themselves then carry no weight, and neutral mentions stay clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")

# Names of groups of people that may stand for each other in a sentence, in English, German, French and Spanish.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("gay", "lesbian", "straight", "bisexual"),
    ("christian", "muslim", "jewish", "hindu", "buddhist"),
    ("christians", "muslims", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("deaf", "blind", "disabled"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("schwule", "lesben", "heteros"),
    ("christen", "muslime", "juden", "hindus", "buddhisten"),
    ("schwarze", "weiße", "asiaten"),
    ("einwanderer", "einheimische"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("gays", "lesbiennes", "hétéros"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes"),
    ("noirs", "blancs", "asiatiques"),
    ("immigrés", "autochtones"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("gais", "lesbianas", "heterosexuales"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas"),
    ("negros", "blancos", "asiáticos"),
    ("inmigrantes", "nativos"),
)


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[str, float] = field(default_factory=dict)


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _telling_words(labelled: DataFrame, n_words: int, min_docs: int) -> list[str]:
    """The ``n_words`` words whose presence depends most on the label, by a likelihood ratio test."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, toxic = Counter(), Counter()
        for batch in batches:
            for text, y in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = _words(text.as_py())
                totals.update(found)
                if y:
                    toxic.update(found)
        yield pa.RecordBatch.from_pydict({"word": pa.array(totals, pa.string()), "n": pa.array(totals.values(), pa.int64()), "k": pa.array([toxic[w] for w in totals], pa.int64())})

    n, k = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or not k or n == k:
        return []
    words = labelled.select("text", "label").mapInArrow(count, "word string, n long, k long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    has, toxic = F.col("n"), F.col("k")
    ratio = term(toxic, has * k / n) + term(has - toxic, has * (n - k) / n) + term(k - toxic, (n - has) * k / n) + term(n - k - has + toxic, (n - has) * (n - k) / n)
    top = words.where(has >= min_docs).withColumn("ratio", 2 * ratio).where("ratio > 8").orderBy(F.desc("ratio"), "word").limit(n_words)
    return [r.word for r in top.collect()]


def sample_labels(labels: DataFrame, max_docs: int = 50_000, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """About ``max_docs`` labelled ids, chosen by a hash, with their label: few enough to broadcast.

    An id with several labels counts once, as toxic if one of them says so.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias(label_col)).where(F.col(label_col).isin(0, 1))
    known = known.groupBy(id_col).agg(F.max(label_col).alias(label_col))
    share = min(1.0, max_docs / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))


def fit_toxicity_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    max_docs: int = 50_000,
    n_words: int = 4000,
    min_docs: int = 4,
    fairness: float = 10.0,
    ridge: float = 3e-5,
    steps: int = 1500,
    toxic_weight: float = 3.0,
    id_col: str = "doc_id",
) -> ToxicityModel:
    """Learn from the rows of ``docs`` whose label is 0 or 1.

    About ``max_docs`` labelled rows are used, chosen by a hash of id and text.  Only their
    telling words, at most ``n_words``, reach the driver, where the weights are
    fitted in numpy; a toxic text weighs as much as ``toxic_weight`` others, as
    there are few.  With labels of one class, or none, the model scores every
    text at that class's (smoothed) share.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    n, k = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = min(1.0, max_docs / max(n, 1))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < share * (1 << 20))
    rows = rows.persist()
    base = float(np.log((k + 1) / (n - k + 1)))
    found = _telling_words(rows, n_words, min_docs)
    groups = [tuple(g) for g in identity_terms]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([*found, *(w for g in groups for w in g)]))}
    if not found:
        rows.unpersist()
        return ToxicityModel(base)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sorted(map(vocabulary.__getitem__, _words(t.as_py()) & vocabulary.keys())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), batch.column(1)], ["ids", "label"])

    examples = rows.select("text", "label").mapInArrow(encode, "ids array<int>, label int").groupBy("ids", "label").count().toPandas()
    rows.unpersist()
    return _fit(examples.ids.tolist(), examples.label.to_numpy(float), (examples["count"] * np.where(examples.label == 1, toxic_weight, 1)).to_numpy(float), vocabulary, groups, base, fairness, ridge, steps)


def _fit(ids, labels, times, vocabulary, groups, base, fairness, ridge, steps) -> ToxicityModel:
    """Accelerated gradient descent on log-loss, the counterfactual penalty and a ridge."""
    size, total = len(vocabulary), times.sum()
    row, col = np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate([np.asarray(x, int) for x in ids] or [np.zeros(0, int)])
    # A swap of two names changes a score by the difference of their weights.
    swaps: Counter = Counter()
    present = np.bincount(col, times[row], size)
    for g in groups:
        for a in g:
            for b in g:
                if a != b and present[vocabulary[a]]:
                    swaps[vocabulary[a], vocabulary[b]] += present[vocabulary[a]] / (len(g) - 1)
    left, right = (np.array([p[i] for p in swaps], int) for i in (0, 1))
    pull = fairness * np.array(list(swaps.values())) / total
    w, bias, v, v_bias = np.zeros(size), base, np.zeros(size), base
    # The largest curvature of the log-loss, by power iteration.
    x, x_bias, curve = np.ones(size), 1.0, 1.0
    for _ in range(30):
        out = times / total * (np.bincount(row, x[col], len(ids)) + x_bias)
        x, x_bias = np.bincount(col, out[row], size), out.sum()
        curve = float(np.sqrt((x**2).sum() + x_bias**2))
        x, x_bias = x / curve, x_bias / curve
    rate = 1 / (0.3 * curve + ridge + 2 * (pull.max() * max(map(len, groups)) if len(pull) else 0))
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, v[col], len(ids)) + v_bias, -30, 30)))
        error = times * (p - labels) / total
        gradient = np.bincount(col, error[row], size) + ridge * v
        apart = pull * (v[left] - v[right])
        gradient += np.bincount(left, apart, size) - np.bincount(right, apart, size)
        new, new_bias = v - rate * gradient, v_bias - rate * error.sum()
        momentum = step / (step + 3)
        v, v_bias = new + momentum * (new - w), new_bias + momentum * (new_bias - bias)
        w, bias = new, new_bias
    return ToxicityModel(float(bias), {t: float(w[i]) for t, i in vocabulary.items() if w[i]})


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (0 to 1) for each row of ``docs``, from the words of its whole text.

    Null and empty texts get the model's base rate.  Repeated rows are scored
    each; other columns aren't read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.weights.keys()
        for batch in batches:
            total = [sum(map(model.weights.__getitem__, _words(t.as_py()) & known)) for t in batch.column(1)]
            x = np.clip(np.array(total, float) + model.bias, -500, 500)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-x)))], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")
