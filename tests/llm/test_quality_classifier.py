import random

import numpy as np
import pytest
from newsignal.llm.quality_classifier import STATISTICS, QualityModel, document_statistics, fit_quality_model, score_quality
from pyspark.sql import functions as F
from tests.llm.odd_rows import TEXTS, odd_documents


def made_documents(spark, n=600):
    """Made-up prose, labelled 1, and texts that shout, repeat a word or list signs, labelled 0."""
    r, rows = random.Random(8), []
    for i in range(n):
        words = ["".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9))) for _ in range(r.randint(15, 200))]
        text = ". ".join(" ".join(words[k : k + 9]).capitalize() for k in range(0, len(words), 9)) + "."
        bad = (text.upper().replace(".", "!!!"), " ".join(words[:1] * len(words)), " | ".join(words))[i % 3]
        rows.append((i, bad if i % 5 == 0 else text, int(i % 5 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_documents_are_told_apart(spark):
    known = document_statistics(made_documents(spark), ("doc_id", "quality"))
    model = fit_quality_model(known.where("doc_id % 4 <> 2"))
    held = score_quality(known.where("doc_id % 4 = 2"), model).collect()
    assert len(held) == 150 and sum((x.score >= 0.7) == x.quality for x in held) >= 148


def test_scores_equal_the_densities_in_numpy(spark):
    known = document_statistics(made_documents(spark, 120), ("doc_id", "quality"))
    rows = known.toPandas()
    x, y = np.stack(rows.statistics), rows.quality.to_numpy()
    model = fit_quality_model(known, towards_all=0.2, towards_diagonal=0.05)
    own = [np.cov(x[y == k].T, bias=True) for k in (0, 1)]
    both = sum(c * np.mean(y == k) for k, c in enumerate(own))
    log_p = []
    for k in (0, 1):
        c = 0.8 * own[k] + 0.2 * both
        c = 0.95 * c + 0.05 * np.diag(np.diag(c)) + 1e-4 * np.eye(len(STATISTICS))
        z = x - x[y == k].mean(0)
        log_p.append(-0.5 * (np.einsum("ij,jk,ik->i", z, np.linalg.inv(c), z) + np.linalg.slogdet(c)[1]))
    odds = log_p[1] - log_p[0] + np.log(model.share / (1 - model.share))
    got = {r.doc_id: r.score for r in score_quality(known, model).collect()}
    assert [got[i] for i in rows.doc_id] == pytest.approx(1 / (1 + np.exp(-np.clip(odds, -700, 700))), abs=1e-6)


def test_odd_documents_get_a_score(spark):
    model = fit_quality_model(document_statistics(made_documents(spark), ("quality",)))
    odd = odd_documents(spark)
    got = score_quality(document_statistics(odd), model).collect()
    assert len(got) == len(TEXTS) and all(0 <= x.score <= 1 for x in got)
    assert all(x.score == model.share for x in got if x.doc_id in (2, 3, 4))
    one_class = fit_quality_model(document_statistics(made_documents(spark).where("quality = 1"), ("quality",)))
    assert one_class == QualityModel(one_class.share) and one_class.share > 0.9
    assert fit_quality_model(document_statistics(odd.limit(0).withColumn("quality", F.lit(1)), ("quality",))).share == 0.5
    assert score_quality(document_statistics(odd.limit(0)), model).count() == 0
