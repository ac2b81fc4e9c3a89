"""The pipeline's stages, one after the other, over all documents."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_decide(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= seen
        seen = ids
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert docs.where("NOT round_trip").count() == 0
