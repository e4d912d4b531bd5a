"""Plain-Python statements of the tagging and ranking rules, for checking the Spark jobs."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict


def is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def dictionary(rows) -> dict[str, set[str]]:
    names: dict[str, set[str]] = defaultdict(set)
    for name, symbol in rows:
        n = (name or "").strip()
        s = (symbol or "").strip().upper()
        if n and s:
            names[n].add(s)
    return names


def tag(text: str, names: dict[str, set[str]]) -> list[str]:
    """Leftmost-longest, non-overlapping whole-word matches; sorted distinct tickers."""
    by_first: dict[str, list[str]] = defaultdict(list)
    for n in names:
        by_first[n[0]].append(n)
    for v in by_first.values():
        v.sort(key=len, reverse=True)
    out: set[str] = set()
    i = 0
    while i < len(text):
        hit = None
        if i == 0 or not is_word(text[i - 1]):
            for n in by_first.get(text[i], ()):
                end = i + len(n)
                if text.startswith(n, i) and (end == len(text) or not is_word(text[end])):
                    hit = n
                    break
        if hit:
            out |= names[hit]
            i += len(hit)
        else:
            i += 1
    return sorted(out)


def current(rows: list[dict]) -> list[dict]:
    best: dict[int, dict] = {}
    for r in rows:
        b = best.get(r["news_id"])
        if b is None or r["revision"] > b["revision"]:
            best[r["news_id"]] = r
    return list(best.values())


def label(r: dict) -> str:
    s = (r["sentiment"] or "").strip().upper()
    if s in ("POSITIVE", "NEUTRAL", "NEGATIVE"):
        return s
    c = r["compound"]
    if c is not None and c > 0.05:
        return "POSITIVE"
    if c is not None and c < -0.05:
        return "NEGATIVE"
    return "NEUTRAL"


def rank_stocks(arts: list[dict], names, n: int = 10) -> list[tuple]:
    per: dict[str, list] = defaultdict(list)
    for a in arts:
        text = (a["title"] or "") + " " + (a["content"] or "")
        for s in tag(text, names):
            per[s].append(a)
    rows = []
    for s, lst in per.items():
        imp = [abs(a["compound"]) * 100 for a in lst if a["compound"] is not None]
        if not imp:
            continue
        cnt = Counter(label(a) for a in lst)
        top = max(cnt.values())
        mode = min(k for k, v in cnt.items() if v == top)
        avg = sum(imp) / len(imp)
        rows.append((s, avg, len(imp), mode, avg * math.log(1 + len(imp))))
    rows.sort(key=lambda r: (-r[4], r[0]))
    return [(i + 1, *r) for i, r in enumerate(rows[:n])]


def weighted(arts: list[dict], names) -> list[tuple]:
    per: dict[str, list] = defaultdict(list)
    for a in arts:
        if a["compound"] is None:
            continue
        text = (a["title"] or "") + " " + (a["content"] or "")
        for s in tag(text, names):
            per[s].append(a)
    stats = {}
    for s, lst in per.items():
        c = [a["compound"] for a in lst]
        imp = [abs(x) * 100 for x in c]
        labs = Counter(label(a) for a in lst)
        stats[s] = (len(lst), sum(c) / len(c), sum(imp) / len(imp), max(imp),
                    labs["POSITIVE"] / len(lst), labs["NEGATIVE"] / len(lst), labs["NEUTRAL"] / len(lst))
    max_n = max(v[0] for v in stats.values())
    rows = []
    for s, (n, sm, im, imax, p, ng, nu) in stats.items():
        cf = math.log1p(n) / math.log1p(max_n)
        score = (0.6 * (sm + 1) / 2 + 0.4 * im / 100) * cf
        rows.append((s, score, im, imax, sm, p, ng, nu, n, cf))
    rows.sort(key=lambda r: (-r[1], r[0]))
    return [(i + 1, *r) for i, r in enumerate(rows)]
