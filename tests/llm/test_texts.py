import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsignal.llm import pieces
from newsignal.llm.language_id import fit_language_model, identify_language
from newsignal.llm.mixing import mix_sources, poisson_count, repetition_rates
from newsignal.llm.personal_data import find_personal_data, mask_personal_data, regular_spans, train_tagger
from newsignal.llm.quality_rules import apply_quality_rules
from newsignal.llm.toxicity import fit_toxicity_model, score_toxicity
from newsignal.llm.url_reputation import UrlRule, host_reputation, judge_urls, page_outcome
from tests.llm.odd_rows import TEXTS, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_best_segmentations_equal_all_segmentations(vocabulary):
    for word in (" walking", "tests", " é漢", " ab"):
        every = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            parts = "".join(c + "\0" * k for c, k in zip(word, [*cuts, 0], strict=True)).split("\0")
            scores = [(vocabulary.scores.get(p) or (0, len(p.encode()) * vocabulary.byte_score if len(p) == 1 else None))[1] for p in parts]
            if None not in scores:
                every.append(sum(scores))
        assert [s for s, _ in pieces.segment(word, vocabulary, 5)] == sorted(every, reverse=True)[:5]


def test_equally_good_segmentations_are_all_found(spark, vocabulary):
    # Made-up words; the first two have two best segmentations in this vocabulary.
    words = [" thoner$$$", " rrrrga", " walking", "tests", " aaaaaaaa", " ababab"]
    assert sum(a[0] == b[0] for a, b in (pieces.segment(w, vocabulary, 2) for w in words)) >= 2
    first = dict(pieces.Lattice(vocabulary).first_choices(list(words)))
    for w in words:
        score, ids = pieces.segment(w, vocabulary, 1)[0]
        assert first[w][:2] == (np.array(ids, np.int32).tobytes(), score)
    docs = spark.createDataFrame([(i, w.strip()) for i, w in enumerate(words)], "doc_id long, text string")
    for r in pieces.encode_pieces(docs, vocabulary, n_best=4).collect():
        want = pieces.segment(" " + r.text, vocabulary, 4)
        got = [(r.score, tuple(r.ids)), *((o.score, tuple(o.ids)) for o in r.others)]
        assert sorted(got) == sorted((s / pieces.SCALE, ids) for s, ids in want)


def test_pieces_give_the_text_back(spark, vocabulary):
    encoded = pieces.encode_pieces(odd_documents(spark), vocabulary, n_best=3)
    rows = pieces.decode_pieces(encoded, vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.decoded == (r.text or "")
        scores = [r.score, *(o.score for o in r.others)]
        assert scores == sorted(scores, reverse=True) and len({tuple(o.ids) for o in r.others} | {tuple(r.ids)}) == len(scores)


def test_poisson_counts_follow_the_distribution(spark):
    table = spark.range(20_000).select(((F.col("id") + 0.5) / 20_000).alias("u"))
    for mean in (0.3, 2.0, 900.0):
        got = [r[0] for r in table.select(poisson_count(F.col("u"), F.lit(mean))).collect()]
        assert sum(got) / len(got) == pytest.approx(mean, rel=0.01)
        assert sum((x - mean) ** 2 for x in got) / len(got) == pytest.approx(mean, rel=0.03)
    assert sum(r[0] == 0 for r in table.select(poisson_count(F.col("u"), F.lit(2.0))).collect()) == round(20_000 * math.exp(-2))


def test_mix_reaches_target_weights(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.when(F.col("id") % 9 < 8, "big").otherwise("small").alias("source"))
    mixed = mix_sources(docs, weights={"big": 1, "small": 1})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["big"] == pytest.approx(4500, rel=0.05) and sizes["small"] == pytest.approx(4500, rel=0.05)
    assert mixed.exceptAll(mix_sources(docs, weights={"big": 1, "small": 1})).count() == 0
    assert mix_sources(odd_documents(spark)).columns[:9] == odd_documents(spark).columns
    assert mix_sources(odd_documents(spark, [])).count() == 0 and repetition_rates(odd_documents(spark)).count() == 2


def test_language_of_held_out_texts(spark):
    r = random.Random(2)
    words = {"en": "the and of to in is that it for was on are".split(), "de": "der die und das ist nicht mit ein für auf".split()}
    rows = [(i, " ".join(r.choice(words[k]) for _ in range(r.randint(4, 60))), k) for i, k in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 80"))
    found = {x.doc_id: x.lang_pred for x in identify_language(docs.where("doc_id >= 80"), model).collect()}
    assert found == {i: k for i, _, k in rows if i >= 80}
    odd = {x.doc_id: (x.lang_pred, x.score > 0) for x in identify_language(odd_documents(spark), model).collect()}
    assert len(odd) == 9 and all(odd[i] == ("und", False) for i in (2, 3, 4, 5)) and odd[1] == ("en", True)
    assert {x.lang_pred for x in identify_language(docs, fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_quality_measures_equal_a_scan(spark):
    r = random.Random(4)
    texts = [t for _, t in TEXTS] + ["\n".join(" ".join(r.choice("ab# c|d") for _ in range(r.randint(0, 12))) for _ in range(9)) for _ in range(40)]
    rows = {x.doc_id: x for x in apply_quality_rules(odd_documents(spark, list(enumerate(texts)))).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        times: dict = {}
        for run in runs:
            times[run] = times.get(run, 0) + 1
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(8)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        x = rows[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == want
    assert rows[0].failed == ["n_words"] and not rows[1].passed


def test_urls_by_rule_and_reputation(spark):
    rules = (UrlRule("org/", "allow"), UrlRule("a.org/x/", "block"))
    bad = [(i, f"http://spam.bad.net/{i}", False) for i in range(40)]
    rows = [*bad, (50, "https://B.a.org/x/1?q", True), (51, "http://a.org", None), (52, "http://za.org/x/", None), (53, None, None), (54, "no scheme", True), (55, "http://new.good.com/#f", None), (55, "http://new.good.com/#f", None)]
    rows += [(60 + i, f"http://fine.com/{i}", True) for i in range(40)]
    got = {r.page_id: tuple(r)[1:5] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), F.col("good"), rules).collect()}
    assert got[3] == ("spam.bad.net", "/3", None, "block") and got[55] == ("new.good.com", "/", None, "allow")
    assert got[50] == ("b.a.org", "/x/1", "a.org/x/", "block") and got[51][:3] == ("a.org", "", None) and got[52][2:] == ("org/", "allow")
    assert got[53][:2] == got[54][:2] == ("", "") and len(got) == 86


def test_hosts_of_unwanted_pages_are_blocked(spark):
    # Made-up pages: the first two hosts show what they are in the URL and in the text, the others only mention it.
    prose = "The council met on Monday to talk about the new bridge and what it will cost the town over ten years. "
    hosts = {
        "www.free-bets.example.com": prose,
        "shop.example.com": "<title>Viagra</title>" + prose + "Cheap pills and viagra, order cialis now. ",
        "adult-education.example.com": prose * 3 + "A casino closed.",
        "news.example.com": prose,
    }
    rows = [(k, f"https://{h}/{k}", f"<p>{t}</p>") for k, (h, t) in enumerate([x for x in hosts.items() for _ in range(30)])]
    rows += [(200, "https://news.example.com/poker", None), (201, "https://news.example.com/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    good = page_outcome(F.col("url"), F.col("html"))
    assert [r[0] for r in pages.where("page_id >= 200").orderBy("page_id").select(good).collect()] == [False, None]
    verdicts = {(r.host, r.verdict) for r in judge_urls(pages, good, ()).collect()}
    assert verdicts == set(zip(hosts, ["block", "block", "allow", "allow"], strict=True))


def test_domains_below_long_suffixes_have_their_own_rate(spark):
    rows = [(f"{h}.{d}", good) for d, good in (("bad.co.uk", False), ("fine.co.uk", True), ("bad.com", False), ("fine.com", True)) for h in "abc" for _ in range(20)]
    rows += [(f"new.{d}", None) for d in ("bad.co.uk", "fine.co.uk", "bad.com", "fine.com")]
    rate = {r.host: r.rate for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert rate["new.bad.co.uk"] == rate["new.bad.com"] < 0.1 and rate["new.fine.co.uk"] == rate["new.fine.com"] > 0.9


def test_toxicity_ignores_names_of_groups(spark):
    # Made-up labelled sentences in which insults often stand beside one group's name.
    r = random.Random(5)
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = [r.choice("table window garden music paper river".split()) for _ in range(8)]
        words += ["muslim"] * (r.random() < (0.7 if toxic else 0.05)) + ["idiot"] * (toxic and r.random() < 0.8)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fair, plain = fit_toxicity_model(docs), fit_toxicity_model(docs, fairness=0.0)
    apart = lambda m: abs(m.weights.get("muslim", 0) - m.weights.get("christian", 0))
    assert apart(fair) < 0.3 * apart(plain)
    tests = spark.createDataFrame([(1, "you idiot"), (2, "music in the garden"), (3, None), (4, "")], "doc_id long, text string")
    s = {x.doc_id: x.score for x in score_toxicity(tests, fair).collect()}
    assert s[1] > 0.5 > s[2] and s[3] == s[4] and 0 <= s[3] <= 1
    assert score_toxicity(tests, fit_toxicity_model(docs.limit(0))).count() == 4


def test_personal_data_is_found_and_masked(spark):
    # Invented contact data.
    text = "Mail ann.lee+x@mail.example.com, ring +1 (212) 555-0147 or (212) 555-0199; host 10.0.0.256 and 10.0.0.25, card 4539 1488 0343 6467, id 4539148803436468."
    assert [text[s:e] for s, _, e in regular_spans(text)] == ["ann.lee+x@mail.example.com", "+1 (212) 555-0147", "10.0.0.25", "4539 1488 0343 6467"]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no digits"), (5, "7" * 50_000)], "doc_id long, text string")
    found = find_personal_data(docs, train_tagger(docs))
    rows = {r.doc_id: r for r in found.collect()}
    assert sum(s.regular for s in rows[1].spans) == 4 and not any(rows[i].spans for i in (2, 3, 4))
    assert "(212) 555-0199" in [text[s.start : s.end] for s in rows[1].spans if not s.regular]
    masked = {r.doc_id: r.text for r in mask_personal_data(found).collect()}
    assert masked[1].startswith("Mail <email>, ring <phone> or ") and masked[2] is None and masked[4] == "no digits"
    assert hashlib.sha256(masked[5].encode()).digest() == hashlib.sha256(b"7" * 50_000).digest()
