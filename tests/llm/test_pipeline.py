import corpus_pipeline
from tests.llm.helpers import documents, words


def test_stages_keep_columns_and_clean_documents(spark, scratch_dir):
    texts = [" ".join(words(k, 80)) for k in range(30)]
    texts += [texts[0], texts[1].upper(), None, f"{' '.join(words(900, 30))} {' '.join(words(77, 30))}"]
    docs = documents(spark, texts)
    # Labels made up for the test: all known documents are good.
    spark.createDataFrame([(k, 1) for k in range(10)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(77, 30)))], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch_dir)
        assert rows.columns == docs.columns
    left = {r.doc_id for r in rows.select("doc_id").collect()}
    assert left == {*range(30), 32}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == left
