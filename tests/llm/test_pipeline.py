"""Stages of the corpus pipeline on rows without an id and on repeated rows."""

from __future__ import annotations

import random

from corpus_pipeline import keep_good_text, keep_one_of_near_duplicates
from tests.llm.test_quality import made_up
from tests.llm.test_texts import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    """Documents from ids and texts."""
    return spark.createDataFrame([(i, x, "en", "made up", len(x)) for i, x in rows], SCHEMA)


def test_good_text_stays_without_an_id(spark, tmp_path):
    known = words(0, 60).split()
    good = [" ".join(random.Random(i).choices(known, k=150)) for i in range(42)]
    # Junk that is made up for this test.
    junk = " ".join(f"{x.upper()}#%$" for x in words(1, 90).split())
    docs = documents(spark, [*enumerate(good[:40]), (None, good[40]), (None, junk), (50, good[41]), (50, junk)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = keep_good_text(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = {(x["doc_id"], x["text"]) for x in kept.collect()}
    assert {(None, good[40]), (50, good[41])} <= found
    assert junk not in {text for _, text in found}


def test_one_of_several_equal_rows_stays(spark, tmp_path):
    texts = [words(i, 50) for i in range(3)]
    docs = documents(spark, [*enumerate(texts), *enumerate(texts), (None, words(9, 50)), (4, texts[0])])
    kept = keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(x["text"] for x in kept) == sorted([*texts, words(9, 50)])


def test_one_id_with_two_texts_loses_only_the_copy(spark, tmp_path):
    texts = [words(i, 50) for i in range(2)]
    docs = documents(spark, [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[0])])
    kept = keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(x["text"] for x in kept) == sorted(texts)


def test_columns_named_like_a_verdict_pass_through(spark, tmp_path):
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, [(0, words(0, 150))]).selectExpr("*", "'x' AS kept", "1 AS bits", "2 AS perplexity", "3 AS symbols")
    (row,) = keep_good_text(spark, docs, str(tmp_path)).collect()
    assert (row["kept"], row["bits"], row["perplexity"], row["symbols"]) == ("x", 1, 2, 3)


def test_junk_in_any_script_leaves(spark, tmp_path):
    # Texts of the first letters are good, those of the others are junk; both are made up for this test.
    good = [made_up("абвгде", i) for i in range(42)]
    docs = documents(spark, [*enumerate(good), (42, made_up("жзиклм", 0))])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = keep_good_text(spark, docs, str(tmp_path)).collect()
    assert {x["doc_id"]: x["text"] for x in kept if x["doc_id"] >= 40} == {40: good[40], 41: good[41]}
