import random

import corpus_pipeline
import pytest
from newsignal.llm.language_id import fit_language_model
from pyspark.sql import functions as F
from tests.llm.odd_rows import TEXTS, odd_documents


def test_texts_in_unknown_languages_go(spark):
    # Made-up sentences of common words; the foreign ones have no label.
    r = random.Random(7)
    words = {
        "en": "the and of to in is that it for was on are with they this have from not but what all were when your can said there".split(),
        "de": "der die und das ist nicht mit ein für auf dem sich auch eine als nach wie wir aber noch haben werden oder sind".split(),
    }
    rows = [(i, " ".join(r.choice(words[k]) for _ in range(r.randint(4, 60))), k) for i, k in enumerate(["en", "de"] * 60)]
    rows += [(200, "Это русский текст о погоде", None), (201, "Dziękuję bardzo za pomoc w znalezieniu drogi", None)]
    rows += [(202, "this was not for them", None), (203, "das ist", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {x.doc_id: x.lang for x in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert kept == {i: k for i, _, k in rows if k} | {202: "en", 203: "de"}


def test_rows_delivered_twice_stay_once(spark):
    fox, river = "the quick brown fox jumps over the lazy dog", "a river runs slowly through the old town"
    rows = [(1, fox), (1, fox), (2, fox), (2, fox), (3, river), (3, river), (3, "another text of the same id"), (4, "alone")]
    rows += [(None, "no id"), (None, "no id"), (None, "no id either")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert kept == sorted([(1, fox), (3, river), (3, "another text of the same id"), (4, "alone"), (None, "no id"), (None, "no id either")], key=str)


def test_stages_keep_the_columns_of_the_documents(spark):
    # Made-up texts with an invented address; the table has columns whose names the operators use for their own results.
    rows = [*TEXTS, (20, "write to ann.lee@mail.example.com and to bob@mail.example.com about the old house by the river"), (21, "the a " * 40_000)]
    names = ("score", "lang_pred", "spans", "mix_copy", "mix_order", "Place")
    docs = odd_documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in names])
    texts = {i: t for i, t in rows if i}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        found = kept.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in found if r.doc_id for c in names), name
        if stage is corpus_pipeline.mask_private_data:
            assert len(found) == len(rows)
            assert {r.text for r in found if r.doc_id == 20} == {"write to <email> and to <email> about the old house by the river"}
        else:
            assert all(r.text == texts[r.doc_id] for r in found if r.doc_id), name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_whole_pipeline(spark, tmp_path):
    odd_documents(spark).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    ids = sorted(r.doc_id or 0 for r in corpus_pipeline.run(spark, str(tmp_path / "some")).select("doc_id").distinct().collect())
    assert set(ids) <= {0, 1, 7, 8}  # those with words, and one of three equal texts
    odd_documents(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_documents_come_with_a_second_segmentation(spark):
    docs = spark.createDataFrame([(1, "the old house by the river", "en", "web"), (2, None, "en", "web")], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    (other,) = found[1].others
    assert other.ids != found[1].ids and other.score <= found[1].score
    assert found[2].ids == found[2].others == []


def test_too_many_languages_are_an_error(spark):
    docs = spark.createDataFrame([(i, "some text", f"l{i}") for i in range(5)], "doc_id long, text string, lang string")
    assert len(fit_language_model(docs, max_languages=5).languages) == 5
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(docs, max_languages=4)
