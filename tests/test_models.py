"""Properties of the learned jobs: metric laws, probability vectors, reload identity, SVD vs NumPy."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from newsignal.plans import features, vocabulary
from newsignal.functions.sentiment import article_label
from newsignal.operators.vocabulary import vector_terms, with_bigrams


@pytest.fixture(scope="module")
def sf0001():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _majority_share(labels):
    c = Counter(labels)
    return max(c.values()) / sum(c.values())


def test_svd_matches_numpy(spark, sf0001):
    rows = features.svd_features(spark, sf0001).collect()
    tf = vocabulary.tfidf(spark, sf0001).collect()
    ids = sorted(r.news_id for r in rows)
    terms = sorted({r.term for r in tf})
    pos, tp = {x: i for i, x in enumerate(ids)}, {x: i for i, x in enumerate(terms)}
    x = np.zeros((len(ids), len(terms)))
    for r in tf:
        x[pos[r.news_id], tp[r.term]] = r.weight
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    k = len(rows[0].svd)
    ref = x @ vt[:k].T
    for c in range(k):
        if vt[c, np.argmax(np.abs(vt[c]))] < 0:
            ref[:, c] *= -1
    got = np.array([r.svd for r in sorted(rows, key=lambda r: pos[r.news_id])])
    # Components with (near-)repeated singular values are not unique; compare the well-separated ones.
    gaps = np.abs(np.diff(s[: k + 1]))
    sep = [c for c in range(k) if (c == 0 or gaps[c - 1] > 1e-6 * s[0]) and gaps[c] > 1e-6 * s[0]]
    assert np.allclose(got[:, sep], ref[:, sep], atol=1e-8 * s[0])
    ev = ref.var(axis=0, ddof=1) / x.var(axis=0, ddof=1).sum()
    assert np.allclose(rows[0].explained, ev, atol=1e-9)


def test_term_counts(spark, sf0001):
    docs = vocabulary.processed_docs(spark, sf0001).select("news_id", vector_terms(F.col("processed_content")).alias("terms")).collect()
    totals = Counter(t for d in docs for t in d.terms)
    top = set(sorted(totals, key=lambda t: (-totals[t], t))[:100])
    expected = {(d.news_id, t, n) for d in docs for t, n in Counter(d.terms).items() if t in top}
    rows = vocabulary.term_counts(spark, sf0001).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_bigrams_cut_the_text_once(spark):
    df = spark.createDataFrame([("big red dog",), ("one",), ("",)], "t string").select(with_bigrams(vector_terms(F.col("t"))).alias("g"))
    assert [r.g for r in df.collect()] == [["big", "red", "dog", "big red", "red dog"], ["one"], []]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
