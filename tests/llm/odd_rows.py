"""Small tables with the cases that every corpus operator must take."""

# Made-up texts: null, empty, blank, without letters, repeated, very long.
TEXTS = [
    (1, "the quick brown fox jumps over the lazy dog and runs into the dark wood near the river"),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "12345 --- !!!"),
    (6, "the quick brown fox jumps over the lazy dog and runs into the dark wood near the river"),
    (6, "the quick brown fox jumps over the lazy dog and runs into the dark wood near the river"),
    (None, "a row without an id"),
    (7, "word " * 30_000),
    (8, "übergroße Straßen — 漢字 🙂 ▁ end"),
]


def odd_documents(spark, rows=TEXTS):
    """Documents with columns whose names the operators also use."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, ids string, spans string, row string"
    return spark.createDataFrame([(i, t, None if i == 2 else "en", None if i == 3 else "s", None, None, None, None, None) for i, t in rows], schema)
