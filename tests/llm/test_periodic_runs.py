import random

import numpy as np
from newsignal.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.odd_rows import TEXTS, odd_documents


def scan(words, min_words):
    """Every run, by comparing the words with themselves at each lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j > i and j - i + lag >= max(min_words, 2 * lag):
                found.setdefault((i, j - i + lag), lag)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def random_words(r):
    words = [r.randrange(r.choice([1, 2, 3, 6])) for _ in range(r.randint(0, 120))]
    if words and r.random() < 0.7:
        a = r.randrange(len(words))
        p = 1 + r.randrange((len(words) - a) // 2 + 1)
        words[a:] = [words[a + i % p] for i in range(len(words) - a)]
    return words


def test_runs_equal_a_scan_of_every_lag():
    r, total = random.Random(1), 0
    for k in range(1500):
        words, least = random_words(r), (12, 12, 2, 5, 13)[k % 5]
        want = scan(words, least)
        assert find_runs(np.array(words, np.int64), least) == want
        total += len(want)
    assert total > 1000


def test_texts_keep_the_first_period_of_each_run(spark):
    r = random.Random(3)
    made = [(100 + k, r.choice([" ", "\n", " \t"]).join(f"w{w}é" for w in random_words(r))) for k in range(60)]
    rows = [*TEXTS, *made]
    got = collapse_runs(odd_documents(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = dict(made)
    for x in got:
        if x.doc_id in texts:
            words = texts[x.doc_id].split()
            want = scan(words, 12)
            drop = {i for s, n, p in want for i in range(s + p, s + n)}
            assert [tuple(t) for t in x.runs] == want and x.n_words == len(words)
            assert x.collapsed == " ".join(w for i, w in enumerate(words) if i not in drop)
    odd = {x.doc_id: x for x in got}
    assert odd[7].collapsed == "word" and [tuple(t) for t in odd[7].runs] == [(0, 30_000, 1)]
    assert all((odd[i].n_words, odd[i].runs, odd[i].collapsed) == (0, [], "") for i in (2, 3, 4))
    assert collapse_runs(odd_documents(spark, [])).count() == 0
