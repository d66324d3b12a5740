"""The pipeline's stages hand on whole documents."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= 1.5 * before
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.count() == docs.count()
