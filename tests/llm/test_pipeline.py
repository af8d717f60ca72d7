"""The cleaning pipeline's stages on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline

TEXT = "the road along the river was closed for a day because of high water and then opened again to all traffic"
ITEM = "which of the following bridges carries the largest number of cars on a working day in spring"


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, TEXT, "en"), (2, TEXT, "en"), (3, "so: " + ITEM + " ?", "en"), (4, None, None), (5, "12 34", None), (6, "write to a.b@mail.example.com please", "en"), (6, "write to a.b@mail.example.com please", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        ids.append(sorted(r.doc_id for r in docs.collect()))
    assert ids == [[1, 2, 3, 6, 6], [1, 3, 6], [1, 6], [1, 6]]
    assert "a.b@" not in docs.where("doc_id = 6").first().text


def test_different_texts_with_one_id_are_judged_each_on_its_own(spark):
    docs = spark.createDataFrame([(2, ITEM), (2, TEXT), (1, TEXT), (None, TEXT)], "doc_id long, text string")
    out = corpus_pipeline.one_of_each(spark, docs, "")
    assert {(r.doc_id, r.text) for r in out.collect()} == {(2, ITEM), (1, TEXT), (None, TEXT)}
