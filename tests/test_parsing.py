"""Snapshot JSON and uploaded CSV parsing on made-up payloads, including broken ones."""

import datetime as dt
from newsignal.sources.uploads import parse_batches, record_counts, validate_records

NOW = dt.datetime(2024, 1, 1)


def test_uploads(spark):
    # Made-up upload files for the test.
    files = [
        (1, NOW, "a.csv", '﻿ Title ,CONTENT,symbol\r\nT1,"body, with ""quotes""\nand a newline",ZA\n\nT2,,ZB\n,c3,\nT4,c4\n'),
        (2, NOW, "b.csv", "title,content\n"),
        (3, NOW, "c.csv", "title,symbol\nT1,ZA\n"),
    ]
    batches = spark.createDataFrame(files, "batch_id long, uploaded_at timestamp_ntz, file_name string, csv_text string")
    v = validate_records(parse_batches(batches)).orderBy("batch_id", "record_no").collect()
    got = [(r.batch_id, r.record_no, r.title, r.content, r.symbol, r.valid, r.reason) for r in v]
    assert got == [
        (1, 1, "T1", 'body, with "quotes"\nand a newline', "ZA", True, None),
        (1, 2, "T2", None, "ZB", False, "empty content"),
        (1, 3, None, "c3", None, False, "empty title"),
        (1, 4, "T4", "c4", None, False, "field count"),
        (3, 1, "T1", None, "ZA", False, "missing column"),
    ]
    q = {r.batch_id: tuple(r)[1:] for r in record_counts(batches, validate_records(parse_batches(batches))).collect()}
    assert q == {1: (4, 1, 3, 25), 2: (0, 0, 0, None), 3: (1, 0, 1, 0)}
