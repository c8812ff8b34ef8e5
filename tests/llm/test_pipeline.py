"""The stages of the corpus pipeline, one after another, over made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import documents, prose


def test_stages_remove_what_they_name_and_keep_the_rest(spark, tmp_path):
    passage = prose(500, 30)
    texts = [f"Site menu\n{prose(k, 80)}" for k in range(40)]
    texts += [texts[3], texts[3] + " end", prose(60, 50) + " " + passage + " " + prose(61, 50), None, ""]
    texts += [prose(k, 40) + " you idiot loser" for k in range(100, 130)]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, 1, int(k >= 45)) for k in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(40), 42, 43, 44}
    assert left[0].text == prose(0, 80) and left[0].n_chars == len(left[0].text)
    assert passage not in left[42].text and left[42].text.startswith(prose(60, 50))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
