"""Personal data: patterns for the regular forms, a learned tagger for the others.

E-mail addresses, IP addresses, card and phone numbers in their regular forms
are found by patterns.  They are also the labelled spans that a character
tagger (bidirectional LSTM with CRF transitions) is trained on, together with
looser spellings of the same data, such as ``(212) 555-0147`` without a country
code or an address with spaces around the at sign.  The tagger reads
overlapping windows around every digit and at sign of a text; its tag scores
are averaged where windows overlap, and one best tag sequence is chosen over
the whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsignal.llm import tagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, end

HINT = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW = 64
CONTEXT = 24
SYMBOLS = 48


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _valid(kind: int, text: str) -> bool:
    if kind == 0:
        return "@" in text and "." in text.partition("@")[2]
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15


def regular_spans(text: str) -> list[Span]:
    """Personal data in regular form, ordered by start and kind; each kind leftmost first, without overlaps."""
    found: list[Span] = []
    if not HINT.search(text):
        return found
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
            past = domain.end()
        at = text.find("@", max(past, at + 1))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def _symbols(text: str) -> np.ndarray:
    """Letters by case, digits and white space as one symbol each, other ASCII characters as themselves."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOL_OF[np.minimum(points, 128)]


def _symbol_table() -> np.ndarray:
    kinds, table = {}, []
    for i in range(129):
        c = chr(i)
        kind = "other" if i == 128 else "A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else "\n" if c in "\r\n" else c if c.isprintable() else "space"
        table.append(kinds.setdefault(kind, len(kinds)))
    return np.array(table)


_SYMBOL_OF = _symbol_table()


def _loose_forms(kind: int, text: str, r: np.random.Generator) -> str:
    """A looser spelling of personal data of ``kind``."""
    if kind == 0:
        return text.replace("@", (" @ ", "(@)", "[@]", " @")[r.integers(4)])
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return text.replace(".", ("[.]", " . ")[r.integers(2)])
    if kind == 2:
        return ("./_"[r.integers(3)]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    last = digits[-10:]
    return (f"({last[:3]}) {last[3:6]}-{last[6:]}", f"{last[:3]}-{last[3:6]}-{last[6:]}", f"({last[:3]}){last[3:6]} {last[6:]}", f"{last[:3]}.{last[3:6]}.{last[6:]}")[r.integers(4)]


def _made_up(kind: int, r: np.random.Generator) -> str:
    """Random personal data in regular form, for kinds that the corpus lacks."""
    number = lambda n: "".join(map(str, r.integers(0, 10, n)))
    name = lambda: "".join(chr(97 + c) for c in r.integers(0, 26, r.integers(2, 9)))
    if kind == 0:
        return f"{name()}{'._+-'[r.integers(4)]}{name()}@{name()}.{'example' if r.integers(2) else name()}.com"
    if kind == 1:
        return ".".join(map(str, r.integers(1, 256, 4)))
    if kind == 2:
        start = number(15)
        return next(start + str(d) for d in range(10) if luhn(start + str(d)))
    return f"+{r.integers(1, 99)} ({number(3)}) {number(3)}-{number(4)}"


def _not_personal(r: np.random.Generator) -> str:
    """Digits that mean something else: amounts, dates, versions, keys, plain numbers."""
    n = lambda a, b: str(r.integers(a, b))
    return (
        lambda: "".join(map(str, r.integers(0, 10, r.integers(1, 14)))),
        lambda: f"{n(1990, 2030)}-{r.integers(1, 13):02}-{r.integers(1, 29):02}",
        lambda: f"{n(1, 29)}/{n(1, 13)}/{n(1990, 2030)}",
        lambda: f"${n(1, 999)},{r.integers(0, 1000):03}.{r.integers(0, 100):02}",
        lambda: f"{n(0, 20)}.{n(0, 20)}.{n(0, 99)}",
        lambda: f"{n(0, 24)}:{r.integers(0, 60):02}",
        lambda: r.bytes(r.integers(4, 21)).hex(),
        lambda: f"@{chr(97 + r.integers(26))}{r.bytes(3).hex()}",
        lambda: f"{n(1, 999)}-{n(1, 999)}",
    )[r.integers(9)]()


def _examples(found: list[tuple[str, int, str, str]], seed: int, n: int = 6000) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and their tags, from spans (text before, kind, span, text after)."""
    r = np.random.default_rng(seed)
    near = [(re.sub("[0-9@+]+", " ", f[0]), re.sub("[0-9@+]+", " ", f[3])) for f in found] or [(" ", " ")]
    known = [[f[2] for f in found if f[1] == k] for k in range(4)]
    x, y = [], []
    for i in range(n):
        before, after = near[r.integers(len(near))]
        kind = int(r.integers(4)) if i % 2 else -1
        span = _not_personal(r)
        if kind >= 0:
            span = known[kind][r.integers(len(known[kind]))] if known[kind] and r.integers(3) else _made_up(kind, r)
            span = _loose_forms(kind, span, r) if r.integers(2) else span
        start = int(r.integers(4, WINDOW - 8))
        text = (before.rstrip() + " ")[-start:].rjust(start) + span
        text = (text + (" " if r.integers(4) else ",. \n"[r.integers(4)]) + after.lstrip()).ljust(WINDOW)[:WINDOW]
        tags = np.zeros(WINDOW, int)
        if kind >= 0:
            tags[start : start + len(span)] = 2 + 2 * kind
            tags[start] = 1 + 2 * kind
        x.append(_symbols(text))
        y.append(tags)
    return np.stack(x), np.stack(y)


def train_tagger(docs: DataFrame, text_col: str = "text", max_docs: int = 20_000, max_spans: int = 2_000, steps: int = 250, seed: int = 11, id_col: str = "doc_id") -> tagger.Weights:
    """Train the tagger on labelled spans in their surroundings.

    About ``max_docs`` documents, chosen by a hash of id and text, are searched for regular
    spans; up to ``max_spans`` of them, with the text around them, reach the
    driver.  Half of the examples hold a span as found or respelled, or a
    made-up one of a kind that is rare; the others hold other numbers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    share = min(1.0, max_docs / max(1, texts.count()))
    picked = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < share * (1 << 20)).select("text")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t in batch.column(0):
                text = t.as_py()
                spans = regular_spans(text) or [(min(len(text), 200), -1, min(len(text), 200))]
                rows += [(text[max(0, s - WINDOW) : s], k, text[s:e], text[e : e + WINDOW]) for s, k, e in spans]
            cols = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (pa.string(), pa.int32(), pa.string(), pa.string()), strict=True)], ["before", "kind", "span", "after"])

    found = picked.mapInArrow(surroundings, "before string, kind int, span string, after string")
    found = found.where("length(span) < 40").orderBy(F.desc(F.col("kind") >= 0), F.xxhash64("before", "span"), "before", "span", "after").limit(max_spans).collect()
    x, y = _examples([(f.before, f.kind, f.span, f.after) for f in found], seed)
    return tagger.train(tagger.initial(SYMBOLS, 24, 1 + 2 * len(KINDS)), x, y, steps)


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text within ``CONTEXT`` characters of a digit or at sign."""
    lo = hi = 0
    for m in re.finditer(r"[0-9@]+", text):
        if m.start() - CONTEXT > hi:
            if hi:
                yield lo, hi
            lo = m.start() - CONTEXT
        hi = m.end() + CONTEXT
    if hi:
        yield lo, min(hi, len(text))


def _emissions(parts: list[np.ndarray], weights: tagger.Weights) -> list[np.ndarray]:
    """Tag scores of each part, averaged over windows of ``WINDOW`` characters that overlap by half."""
    starts = [(i, s) for i, p in enumerate(parts) for s in range(0, max(1, len(p) - WINDOW // 2), WINDOW // 2)]
    windows = np.full((len(starts), WINDOW), _SYMBOL_OF[32])
    for k, (i, s) in enumerate(starts):
        own = parts[i][s : s + WINDOW]
        windows[k, : len(own)] = own
    out = [np.zeros((len(p), weights["bias"].size), np.float32) for p in parts]
    times = [np.zeros((len(p), 1), np.float32) for p in parts]
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(np.float32)
    for lo in range(0, len(starts), 512):
        for (i, s), e in zip(starts[lo : lo + 512], tagger.scores(weights, windows[lo : lo + 512]), strict=True):
            n = min(WINDOW, len(parts[i]) - s)
            out[i][s : s + n] += e[:n] * trust[:n]
            times[i][s : s + n] += trust[:n]
    return [o / t for o, t in zip(out, times, strict=True)]


def tagged_spans(texts: list[str], weights: tagger.Weights) -> list[list[Span]]:
    """What the tagger finds in each text, checked for the right number of digits and the like."""
    places = [(i, lo, hi) for i, t in enumerate(texts) for lo, hi in _stretches(t)]
    places.sort(key=lambda p: p[2] - p[1])
    found: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(places), 1024):
        own = places[first : first + 1024]
        scores = _emissions([_symbols(texts[i][lo:hi]) for i, lo, hi in own], weights)
        for a in range(0, len(own), 64):  # of similar length
            group = scores[a : a + 64]
            padded = np.zeros((len(group), max(map(len, group)), group[0].shape[1]), np.float32)
            padded[:, :, 0] = 50
            for k, s in enumerate(group):
                padded[k, : len(s)] = s
            for (i, lo, hi), tags in zip(own[a : a + 64], tagger.viterbi(padded, weights["next"]), strict=True):
                inside = np.where(tags > 0, (tags + 1) // 2, 0)[: hi - lo]
                cuts = np.flatnonzero(np.diff(inside, prepend=0, append=0) | np.append(tags[: hi - lo] % 2, 0))
                for s, e in zip(cuts[:-1], cuts[1:], strict=True):
                    span = texts[i][lo + s : lo + e]
                    kind = int(inside[s]) - 1
                    if kind >= 0 and _valid(kind, span):
                        found[i].append((lo + int(s), kind, lo + int(e)))
    return found


def find_personal_data(docs: DataFrame, weights: tagger.Weights, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` with spans, an array of struct(start, end, kind, regular) by start and kind.

    Offsets count characters, the end is exclusive.  All regular spans are
    there; those of the tagger are added where they overlap none.  Null texts
    count as empty.  A column named spans is replaced.
    """
    kept = docs.drop("spans")
    kind = T._parse_datatype_string("array<struct<start:int,end:int,kind:string,regular:boolean>>")
    schema = T.StructType([*kept.schema.fields, T.StructField("spans", kind)])
    at = kept.columns.index(text_col)
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("regular", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                rows: list[list] = [[] for _ in range(part.num_rows)]
                texts = {i: t for i, v in enumerate(part.column(at)) if (t := v.as_py()) and HINT.search(t)}
                for (i, text), more in zip(texts.items(), tagged_spans(list(texts.values()), weights), strict=True):
                    spans = regular_spans(text)
                    taken = sorted((s, e) for s, _, e in spans)
                    own = [(s, k, e, True) for s, k, e in spans]
                    own += [(s, k, e, False) for s, k, e in more if not _overlaps(taken, s, e)]
                    rows[i] = [{"start": s, "end": e, "kind": KINDS[k], "regular": r} for s, k, e, r in sorted(own)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, arrow)], names=schema.names)

    return kept.mapInArrow(find, schema)


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    return any(s < end and start < e for s, e in taken)


def mask_personal_data(found: DataFrame, text_col: str = "text") -> DataFrame:
    """``found`` with each span of the text replaced by its kind in angle brackets; spans that overlap give one mark."""
    text, spans = F.col(text_col), F.col("spans")
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(0).alias("at"))

    def step(acc, s):
        before = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        marked = F.concat(acc["done"], F.array(before, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.when(s["start"] >= acc["at"], marked).otherwise(acc["done"]).alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))

    pieces = F.aggregate(spans, start, step, lambda acc: F.array_append(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text))
