"""Tests for the corpus query CLI."""

from tripledger.llm.__main__ import main


def test_query_writes_all_result_rows(spark, small_data, tmp_path):
    main(["license_labels", f"--data={small_data}", f"--output={tmp_path}/labels"])
    documents_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/labels").count() == documents_df.count()
