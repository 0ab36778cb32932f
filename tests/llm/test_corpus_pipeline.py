import corpus_pipeline


def test_all_stages(spark, data_root):
    """Each stage keeps the columns of documents and narrows or repeats what it was given."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == columns
        docs = docs.checkpoint()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    assert docs.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
