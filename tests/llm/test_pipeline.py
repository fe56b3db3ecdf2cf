"""The stages of the corpus pipeline on small documents with columns named like their own."""

import corpus_pipeline
from orderlens.sources.store import materialize
from tests.llm.rows import SCHEMA, odd_rows, sentence

COLUMNS = SCHEMA + ", block string, lang_pred string, copy long"


def test_every_stage_returns_rows_unchanged(spark, scratch):
    passage = sentence(900, 60)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {100 + i: sentence(i, 60) for i in range(20)} | {130: sentence(3, 60), 131: sentence(50, 30) + " " + passage}
    rows = [(*row, "own block", "own lang", 5) for row in [*odd_rows()[:7], *[(i, text, "en", "a", 0, "own", 7) for i, text in texts.items()]]]
    docs, left = spark.createDataFrame(rows, COLUMNS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, scratch))
        assert docs.columns == [name.split()[0] for name in COLUMNS.split(", ")]
        assert set(map(tuple, docs.collect())) <= set(rows)
        left.append({row.doc_id for row in docs.collect()})
    known = {5, 6, 7, *texts}
    assert left == [known, known - {130}, known - {130, 131}, known - {130, 131}]
    written = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {row.doc_id for row in written.collect()} == left[-1]


def test_empty_table(spark, scratch):
    spark.createDataFrame([(1, sentence(1, 60))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
