"""CSV files are read by their own header lines, and text comes back character for character."""

import csv
import gzip

import pytest
from newsignal.plans import articles
from newsignal.sources.news_csv import header_columns, read_news_csv

# Made-up texts with everything that a CSV reader may change.
TEXTS = ["  padded \t", 'say "hi", they said', "one\r\ntwo\nthree\n\nfour", "back\\slash \\\" end\\", "n/a", "null", "<p>Žluť 🙂</p>", "x" * 300_000, "\\N", "#5, rising", "'"]


def write(path, header, rows, end="\n", opener=open, mark=""):
    path.parent.mkdir(exist_ok=True)
    with opener(path, "wt", newline="", encoding="utf-8") as f:
        f.write(mark)
        csv.writer(f, lineterminator=end).writerows([header, *rows])


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    wanted = {}
    heads = (["title", "content", "news_id"], ["news_id", " News ", "TITLE"], ["content", "news_id", "extra", "title"], ["title", "news", "content", "news_id", "title"])
    for k, head in enumerate(heads):
        rows = []
        for i, text in enumerate(TEXTS):
            new = {"news_id": 100 * k + i, "title": TEXTS[-i], "content": text, "extra": "?"}
            wanted[new["news_id"]] = (new["title"], text)
            names = [c.strip().lower() for c in head]
            cells = [new.get("content" if c == "news" and "content" not in names else c, "other") for c in names]
            rows.append(cells if k < 3 else [*cells[:4], "second title"])
        write(tmp_path / "in" / f"f{k}.csv{'.gz' if k == 2 else ''}", head, rows, "\r\n" if k == 1 else "\n", gzip.open if k == 2 else open, "﻿" if k == 0 else "")
    (tmp_path / "in" / "empty.csv").write_text("")
    got = {r.news_id: (r.title, r.content) for r in read_news_csv(spark, str(tmp_path / "in")).collect()}
    assert got == wanted


def test_file_without_text_column_is_an_error(spark, tmp_path):
    write(tmp_path / "in" / "a.csv", ["title", "content"], [["a", "b"]])
    write(tmp_path / "in" / "b.csv", ["title", "body"], [["a", "b"]])
    with pytest.raises(ValueError, match="b.csv"):
        read_news_csv(spark, str(tmp_path / "in"))


def test_replays_are_stored_once(spark, tmp_path):
    rows = [["7", "1", "a", "0.5", "2024-01-02 03:04:05.000006"], ["7", "2", "", "", ""]]
    head = ["news_id", "revision", "content", "compound", "ingested_at"]
    write(tmp_path / "in" / "a.csv", head, rows)
    write(tmp_path / "in" / "b.csv", head[::-1], [r[::-1] for r in rows])
    got = articles.import_news_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("revision").collect()
    assert [(r.news_id, r.revision, r.content, r.compound, str(r.ingested_at)) for r in got] == [(7, 1, "a", 0.5, "2024-01-02 03:04:05.000006"), (7, 2, None, None, "None")]


def test_header_names():
    assert header_columns('﻿Title," News ",date') == ("title", "content", "date")
    assert header_columns("news,content,content") == ("news", "content", "")
