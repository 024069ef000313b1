"""Jobs that run each corpus operator over its full input table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemill.llm import main_text, mixing, search, warc
from kinemill.llm.bpe import BytePairCodec
from kinemill.llm.language import LanguageModel
from kinemill.llm.lexical_search import search_documents
from kinemill.llm.licences import LicenceClassifier, scan_licences
from kinemill.llm.piece_vocabulary import PieceVocabulary
from kinemill.llm.pseudo_likelihood import score_corpus
from kinemill.llm.quality import assess_quality
from kinemill.llm.simhash import find_near_duplicate_groups
from kinemill.llm.tables import read_corpus_table, read_text_table
from kinemill.llm.token_counts import count_tokens
from kinemill.sources.storage import create_scratch_dir, stage

SOURCE_WEIGHTS = (3, 1, 2)
_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
_PIECE_MODEL_FILE = "piece_bpe_32k.model"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it meets its source's certified cutoffs."""
    docs = read_text_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return assess_quality(docs, labels).drop("n_lines", "n_capitals")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a mix of 150% of the corpus.

    Sources are weighted 3, 1, 2, 3, ... in order, and each is used for at most two epochs.
    """
    docs = read_text_table(spark, data_dir, "documents")
    sizes = stage(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mix = mixing.mix_sources(
        sizes, F.col("size"), mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return (
        mix.groupBy("row.doc_id", "size", "source_size", "target", "source", "place")
        .agg(
            F.expr("coalesce(sum(end_word - first_word), 0) AS taken"),
            F.expr("array_sort(collect_set(shard)) AS shards"),
        )
        .select("doc_id", "size", "source_size", "target", "taken", "source", "shards")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_text_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory (scratch by default) and list the records."""
    archive_dir = output_dir or f"{create_scratch_dir(spark)}/archives"
    warc.write_archives(read_text_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        "length AS stored_bytes",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and candidate notice paragraphs."""
    docs = read_text_table(spark, data_dir, "documents")
    return scan_licences(docs, LicenceClassifier.fit(docs))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the most common content path for its host."""
    pages = read_text_table(spark, data_dir, "pages")
    return main_text.extract_main_text(
        pages, main_text.select_winning_paths(pages)
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS long) AS n_chars",
        "path",
        "by_consensus",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = load_multilingual_codec(tokenizer_dir)
    docs = read_text_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", codec.round_trip("text").alias("coded"))
    return encoded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked `held_out` from training."""
    docs = read_text_table(spark, data_dir, "documents")
    prediction = LanguageModel.fit(docs.filter(~_is_holdout())).identify("text")
    return docs.select(
        "doc_id", _is_holdout().alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.top_k(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood under a masked model of the whole corpus."""
    return score_corpus(read_text_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4_096,
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and check the context limit."""
    vocabulary = PieceVocabulary.from_file(
        _tokenizer_path(tokenizer_dir, _PIECE_MODEL_FILE)
    )
    return count_tokens(
        read_text_table(spark, data_dir, "documents"), vocabulary, limit
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, to flag possible contamination."""
    docs = read_text_table(spark, data_dir, "documents")
    return search_documents(docs, read_corpus_table(spark, data_dir, "benchmark"), 10)


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec, by default from `$TOKENIZER_DIR`."""
    return BytePairCodec.from_file(_tokenizer_path(tokenizer_dir, _VOCABULARY_FILE))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
