"""The corpus pipeline over invented documents."""

import corpus_pipeline


def test_stages_return_documents_and_the_last_one_pieces(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == odd_documents.columns
    kept = {r.doc_id for r in documents.collect()}
    assert not kept & {100, 101, 102, 105, 106, 107, 108}
    assert {0, 1, 2, 3, 4, 103, 104, 109, 110, 111} <= kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept


def test_no_documents(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
