"""Reactions to news and rankings over time, against plain-Python statements of the rules."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from newsignal.functions.dates import parse_published_date
from newsignal.plans import articles, history
from newsignal.sources import tables
from newsignal.sources.versions import newest_version
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request, spark):
    folder = request.getfixturevalue(request.param)
    feed = [r.asDict() for r in tables.news_articles(spark, folder).withColumn("day", parse_published_date("date")).collect()]
    names = brute.dictionary([tuple(r) for r in tables.companies(spark, folder).collect()])
    texts = {(r["title"] or "") + " " + (r["content"] or "") for r in feed}
    return folder, feed, names, {t: brute.tag(t, names) for t in texts}


def text(a):
    return (a["title"] or "") + " " + (a["content"] or "")


def test_past_rankings(spark, data, tmp_path):
    folder, feed, names, _ = data
    days = [dt.date(2023, 3, 1), dt.date(2024, 2, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1)]
    want = []
    for day in days:
        known = brute.current([r for r in feed if r["ingested_at"] < dt.datetime.combine(day, dt.time())])
        rows = [(s, round(score, 9), im, top, sm, p, ng, nu, n) for _, s, score, im, top, sm, p, ng, nu, n, _ in brute.weighted(known, names)]
        rows.sort(key=lambda r: (-r[1], r[0]))
        want += [(day, i + 1, *(round(x, 9) if isinstance(x, float) else x for x in r)) for i, r in enumerate(rows)]
    store = str(tmp_path / "store")
    got = [history.backfill_rankings(spark, folder, days, store).collect() for _ in range(2)]
    assert_same([tuple(r) for r in got[0]], want)
    assert sorted(got[0]) == sorted(got[1])
    stored = spark.read.parquet(newest_version(spark, store)).collect()
    assert sorted(r.snapshot_id for r in stored) == [20230301, 20240201, 20241201, 20250101]
    last = json.loads(max(stored).payload)
    assert [s["symbol"] for s in last["ranked_stocks"]] == [w[2] for w in want if w[0] == days[-1]]


def test_recall_by_alias(spark, data):
    folder, feed, names, _ = data
    per_ticker, per_alias, alone = defaultdict(int), defaultdict(int), defaultdict(int)
    by_name = {n: {n} for n in names}
    for a in brute.current(feed):
        found = defaultdict(set)
        for n in brute.tag(text(a), by_name):
            for s in names[n]:
                found[s].add(n)
        for s, aliases in found.items():
            per_ticker[s] += 1
            for n in aliases:
                per_alias[s, n] += 1
                alone[s, n] += len(aliases) == 1
    want = [(s, n, per_ticker[s], per_alias[s, n], per_alias[s, n] / per_ticker[s] if per_ticker[s] else None, alone[s, n]) for n, tickers in names.items() for s in tickers]
    assert_same([tuple(r) for r in articles.tagging_recall_by_alias(spark, folder).collect()], want)


def band(score):
    return next((name for low, name in ((75, "STRONG BUY"), (60, "BUY")) if score > low), "HOLD" if score >= 40 else "SELL" if score >= 25 else "STRONG SELL")


def test_backtest(spark, data):
    folder, feed, _, tagged = data
    log, closes, want = tables.prediction_log(spark, folder).collect(), defaultdict(dict), []
    for b in tables.daily_prices(spark, folder).where("close is not null").collect():
        closes[b.symbol][b.trade_date] = b.close
    months = [dt.date(2023, 6, 1), dt.date(2024, 2, 1), dt.date(2024, 11, 1)]
    for month in months:
        midnight, after = dt.datetime.combine(month, dt.time()), (month + dt.timedelta(31)).replace(day=1)
        served, per, earned = {}, defaultdict(list), {}
        for p in log:
            if p.scored_at < midnight and (p.news_id not in served or (p.scored_at, p.model_version) > (served[p.news_id].scored_at, served[p.news_id].model_version)):
                served[p.news_id] = p
        for a in brute.current([r for r in feed if r["ingested_at"] < midnight]):
            for s in tagged[text(a)] if a["news_id"] in served else ():
                per[s].append(served[a["news_id"]])
        for s, days in closes.items():
            entry, leave = min((d for d in days if month <= d < after), default=None), min((d for d in days if d >= after), default=None)
            if entry and leave and days[entry]:
                earned[s] = (days[leave] - days[entry]) / days[entry] * 100
        rated = defaultdict(list)
        for s, scores in per.items():
            impacts = [min(max(p.impact_score, 0), 100) for p in scores if p.impact_score is not None]
            labels = Counter(p.predicted_sentiment for p in scores if p.predicted_sentiment)
            if impacts:
                usual = min(labels, key=lambda k: (-labels[k], k), default=None)
                rated[band(round(sum(impacts) / len(impacts) / (2 if usual == "NEGATIVE" else 1), 9))].append(s)
        mean = lambda x: sum(x) / len(x) if x else None
        for name, symbols in rated.items():
            returns = [earned[s] for s in symbols if s in earned]
            want.append((month, name, len(symbols), len(returns), mean(returns), mean(list(earned.values()))))
    assert want
    assert_same([tuple(r) for r in history.backtest_recommendations(spark, folder, months).collect()], want)
