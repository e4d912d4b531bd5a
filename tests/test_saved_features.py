"""Features of new articles by saved stages, against NumPy on both sets of articles."""

import math
from collections import Counter

import numpy as np
import pytest
from newsignal.plans import saved_features

FITTED = ["market share rises", "market falls hard", "share price rises", "price of the market share", ""]
NEW = [(10, "market share of an unknown company"), (11, ""), (12, "nothing known"), (13, "price price rises")]


def grams(text):
    words = [w for w in text.split() if w not in ("of", "the", "an")]
    return words + [" ".join(p) for p in zip(words, words[1:])]


def test_new_articles_use_the_fitted_stages(spark, tmp_path):
    path = str(tmp_path / "stages")
    docs = spark.createDataFrame(list(enumerate(FITTED)), "news_id long, processed_content string")
    saved_features.fit_text_stages(docs, path, top=6, k=3)
    total = Counter(g for t in FITTED for g in grams(t))
    vocab = sorted(total, key=lambda g: (-total[g], g))[:6]
    idf = [math.log((1 + len(FITTED)) / (1 + sum(g in grams(t) for t in FITTED))) + 1 for g in vocab]

    def weights(text):
        w = np.array([grams(text).count(g) * i for g, i in zip(vocab, idf, strict=True)])
        return w / (np.linalg.norm(w) or 1)

    axes = np.linalg.svd(np.array([weights(t) for t in FITTED]))[2][:3]
    axes *= np.sign(axes[np.arange(3), np.abs(axes).argmax(1)])[:, None]
    rows = spark.newSession().createDataFrame(NEW, "news_id long, processed_content string")
    got = {r.news_id: r for r in saved_features.apply_text_stages(rows, path).collect()}
    assert len(got) == len(NEW)
    for i, text in NEW:
        w = weights(text)
        assert got[i].terms == sorted(g for g, x in zip(vocab, w, strict=True) if x)
        assert got[i].weights == pytest.approx([w[vocab.index(g)] for g in got[i].terms])
        assert got[i].svd == pytest.approx((axes @ w).tolist(), abs=1e-9)
