"""The whole corpus pipeline on planted cases, odd rows and an empty table."""

import corpus_pipeline


def test_stages_on_small_tables(spark, data_dir):
    documents = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, documents), "test-stage")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    tokens = corpus_pipeline.encode(spark, docs, documents)
    assert tokens.count() == before and tokens.where("not lossless or (length(text) > 0 and n_tokens = 0)").isEmpty()


def test_odd_documents(spark, data_dir):
    line = " ".join(f"word{k}" for k in range(60))
    rows = [
        (1, line, "a", 1.5, "s"),
        (2, line + " more", "b", None, None),
        (None, None, None, None, None),
        (4, "", "c", 0.0, "t"),
    ]
    schema = "doc_id long, text string, toxic string, removed_lines double, component_id string"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, f"{data_dir}/sf0.001")
            assert out.schema.names == docs.columns and out.count() <= docs.count(), name
