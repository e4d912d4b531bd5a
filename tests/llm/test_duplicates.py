import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsignal.llm.components import connected_components
from newsignal.llm.embedding_dedup import Caps, near_duplicate_vectors
from newsignal.llm.ngram_join import ngram_classes
from newsignal.llm.substring_dedup import remove_repeated_strings
from tests.llm.odd_rows import odd_documents


def smallest_reached(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def varied_texts(seed, n=60):
    """Made-up texts: some are edited copies of others, and many share a passage."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(n):
        if texts and r.random() < 0.5:
            words = r.choice(texts).split(" ")
            for _ in range(r.randint(0, 3)):
                words[r.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(r.randint(1, 120))]
            if r.random() < 0.4:
                words[len(words) // 2 : len(words) // 2] = passage.split(" ")
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("n,percent", [(4, 85), (2, 60)])
def test_ngram_classes_equal_all_pairs(spark, n, percent):
    rows = list(enumerate(varied_texts(n)))
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reached(sets, links)
    got = ngram_classes(spark.createDataFrame(rows, "doc_id long, text string"), n=n, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_ngram_classes_of_odd_rows(spark):
    got = [tuple(r) for r in ngram_classes(odd_documents(spark)).collect()]
    assert len(got) == 10
    assert got.count((6, 14, 1)) == 2 and (2, 0, 2) in got and (4, 0, 4) in got and (7, 1, 7) in got and (None, 1, None) in got
    assert ngram_classes(odd_documents(spark, [])).count() == 0


def test_repeated_strings_equal_a_scan(spark):
    rows = [(i, t) for i, t in enumerate([*varied_texts(9), "ab " * 200, "é" * 180, None, "short"])]
    seen, want = set(), {}
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            if b[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(b[k : k + 100])
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeated_strings_of_odd_rows(spark):
    text = "made up " * 20
    rows = [(None, text), (1, text), (2, None), (3, ""), (3, "")]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_spans) for r in remove_repeated_strings(odd_documents(spark, rows)).collect())
    assert got == [(0, 160, 1), (1, 160, 1), (2, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert remove_repeated_strings(odd_documents(spark, [])).count() == 0


def test_near_duplicate_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(80, 16))
    vectors = np.concatenate([base, base[:30] + 0.05 * r.normal(size=(30, 16)), base[:5], np.repeat(base[:1] * 3, 40, 0)]).astype("f4")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = smallest_reached(range(len(unit)), np.argwhere(near).tolist())
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame).collect()}
    assert got == {i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i in want} | {i: (0, i, True) for i, _ in odd}
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def pairs_at(r, n, size, cosines):
    """Two lists of unit vectors whose pairs have the given cosines."""
    x, e = r.normal(size=(2, n, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    e -= (e * x).sum(1, keepdims=True) * x
    e /= np.linalg.norm(e, axis=1, keepdims=True)
    c = np.broadcast_to(cosines, n)[:, None]
    return x, c * x + (1 - c**2) ** 0.5 * e


@pytest.mark.parametrize("total", [1_000, 300_000, 10_000_000])
def test_near_vectors_share_one_of_few_caps(total):
    caps = Caps(48, total)
    a, b = (caps.of(np.rint(x * 32767)) for x in pairs_at(np.random.default_rng(2), 1000, 48, 0.95))
    assert caps.held <= 7 and a.shape == (1000, caps.held)
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).mean() > 0.99


def test_links_close_to_the_bound_are_exact(spark):
    cosines = 0.95 + np.repeat([-1e-4, -1e-6, -1e-9, 1e-9, 1e-6, 1e-4], 10)
    x, y = pairs_at(np.random.default_rng(4), 60, 32, cosines)
    rows = [(i, v.tolist()) for i, v in enumerate([*x, *y])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: int(cosines[i % 60] > 0.95) for i in range(120)}
    assert {r.vec_id: r.component_id for r in got} == {i: i % 60 if cosines[i % 60] > 0.95 else i for i in range(120)}


def test_connected_components_of_chains(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(r.randrange(50, 90), r.randrange(50, 90)) for _ in range(25)]
    want = smallest_reached({x for p in links for x in p}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: want[x] for p in links if p[0] != p[1] for x in p}
    assert len(got) == len({r.node for r in got})
    assert connected_components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    r = np.random.default_rng(8)
    rows = []
    for first, size, n in ((0, 12, 20), (100, 7, 10)):
        base = r.normal(size=(n, size))
        rows += [(first + k, v.tolist()) for k, v in enumerate(np.concatenate([base, base[:3], base[3:5] * 2 + 1e-6]))]
    rows.append((200, [1.0, 2.0]))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {x.vec_id: x.component_id for x in got} == smallest_reached(unit, links)
    assert {x.vec_id: x.n_links for x in got} == {i: sum(i in pair for pair in links) for i in unit}
