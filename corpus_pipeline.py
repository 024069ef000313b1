"""Build a mixed, tokenized training corpus from raw documents.

Every stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir`
is the data directory. All stages but the last preserve the input columns, including extra ones.
The first stage drops null texts and texts without letters, and the third drops duplicate rows.
Empty input produces empty output. If there are texts but none has a language label, the first
stage raises `NotEnoughDataError` rather than dropping them all. See each operator's module for
how it handles other edge cases.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinemill.llm import jobs, mixing
from kinemill.llm.language import LanguageModel, filter_by_language
from kinemill.llm.quality import filter_by_quality
from kinemill.llm.sharding import assign_shards
from kinemill.llm.simhash import drop_near_duplicates
from kinemill.llm.tables import read_corpus_table, read_text_table
from kinemill.session import apply_sql_defaults
from kinemill.sources.steps import Steps
from kinemill.sources.storage import compute_run_id, resume_run
from kinemill.sources.tables import get_table_file_stats


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no learned language accounts for at least half of the words."""
    apply_sql_defaults(spark)
    return filter_by_language(docs, LanguageModel.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or their source's certified thresholds."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    apply_sql_defaults(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero, one or two times."""
    apply_sql_defaults(spark)
    weights = mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.mix_whole_documents(docs, mixing.word_count("text"), weights)


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    settings: mixing.MixSettings = mixing.MixSettings(),
) -> DataFrame:
    """Encode each text as token `ids`, check that it round-trips, and assign the training order.

    The order is given by `shard` and `position`. Shards are assigned here because balancing them
    requires token counts.
    """
    apply_sql_defaults(spark)
    codec = jobs.load_multilingual_codec()
    meta_cols = ("doc_id", "source", "lang")
    encoded_df = docs.select(
        *meta_cols, codec.encode_packed("text").alias("coded")
    ).select(*meta_cols, "coded.*")
    return assign_shards(encoded_df, F.col("n_tokens"), settings).withColumn(
        "ids", codec.unpack("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet.

    Outputs go under `output_dir`, which defaults to a scratch directory. The final output is
    partitioned by shard. An interrupted run resumes after its last completed stage.
    """
    input_stats = (
        get_table_file_stats(spark, sf_dir, name) for name in ("documents", "labels")
    )
    run_id = compute_run_id(*input_stats, *(name for name, _ in STAGES))
    folder = resume_run(
        spark, output_dir, run_id, partial(_run_pipeline, spark, sf_dir)
    )
    return _run_pipeline(spark, sf_dir, folder)


def _run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the stages not yet completed in `folder` and return the final stage's output."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:

        def write_stage(staging_dir: str) -> dict:
            stage_df = stage_fn(spark, docs, sf_dir)
            partition_cols = ["shard"] if stage_fn is tokenize else []
            stage_df.write.partitionBy(partition_cols).parquet(f"{staging_dir}/{name}")
            return stage_df.schema.jsonValue()

        schema = StructType.fromJson(Steps(spark, folder).once(name, write_stage))
        docs = spark.read.schema(schema).parquet(f"{folder}/{name}")
    return docs
