"""Stages of the corpus pipeline on rows that share an id or have none; all texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, drop_toxic


def test_rows_are_dropped_by_row_and_not_by_id(spark, tmp_path):
    copied = "one two three four five six seven eight"
    rows = [(1, copied), (2, copied), (2, "a clean text that shares its id with a copy"), (3, "first text of an id"), (3, "second text with that id")]
    rows += [(None, copied), (None, "a clean text without any id"), (4, "said twice with one id"), (4, "said twice with one id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = {(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {*rows} - {(2, copied), (None, copied)}
    assert drop_near_duplicates(spark, docs, "").count() == len(kept)
    spark.createDataFrame([(1, copied)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.where(docs.text != copied).collect()))


@pytest.fixture
def tables(spark, tmp_path):
    """A made-up corpus with columns that share their names with the stages' own, odd texts included."""
    clean = [f"clean words number {i} of a text about gardens and rivers {i * 7}" for i in range(60)]
    toxic = [f"a text {i} with grobzwarf in its midst and more words {i * 3} and {i * 5}" for i in range(40)]
    texts = [*clean, *toxic, None, "", "said twice by somebody else in the end", "said twice by somebody else in the end", "mail me at a@b.de today please"]
    rows = [(i, t, "t", "s", "k", "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity string, toxic_spans string, row_key string, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 60)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, clean[0])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, str(tmp_path)


def test_stages_return_the_columns_they_were_given(spark, tables):
    docs, folder = tables
    for stage in (drop_toxic, drop_near_duplicates, drop_benchmark_leaks, corpus_pipeline.mask_private):
        kept = stage(spark, docs, folder)
        assert kept.columns[:6] == docs.columns
        assert kept.select("toxicity", "toxic_spans", "row_key", "row").distinct().collect() == [("t", "s", "k", "r")]


def test_whole_pipeline(spark, tables):
    docs, folder = tables
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {i for i in kept if 60 <= i < 100} and 0 not in kept
    assert {*range(1, 60), 100, 101, 102, 104} == set(kept) and kept[104] == "mail me at [email] today please"
    assert docs.where(F.col("doc_id") == 103).count() == 1
