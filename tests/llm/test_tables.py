"""Test the corpus table readers."""

from pyspark.sql import functions as F

from kinemill.llm.tables import read_corpus_table, read_text_table


def test_read_text_table_repartitions_single_small_file(spark, supplied):
    source_df = read_corpus_table(spark, supplied, "documents")
    docs = read_text_table(spark, supplied, "documents")
    assert docs.select(F.spark_partition_id()).distinct().count() > 1
    assert docs.exceptAll(source_df).isEmpty() and docs.count() == source_df.count()


def test_read_text_table_skips_shuffle_with_enough_files(
    spark, supplied, tmp_path, capsys
):
    source_df = read_corpus_table(spark, supplied, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    source_df.repartition(parallelism).write.parquet(f"{tmp_path}/documents.parquet")
    read_text_table(spark, str(tmp_path), "documents").explain()
    assert "Exchange" not in capsys.readouterr().out
