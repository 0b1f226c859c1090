"""Batch jobs that run each operator over a source's full tables.

A source has ``documents`` (``doc_id``, ``text``, ``lang``), ``pages`` (``page_id``, ``url``,
``html``), ``labels`` (``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``). Jobs that
write files put them under ``output``, which defaults to a new path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shoptrail.llm import (
    decontamination,
    language,
    main_text,
    quality,
    recipes,
    simhash,
    token_counts,
    token_files,
    warc,
)
from shoptrail.llm.digest_index import DigestIndex
from shoptrail.llm.encoding import vocabulary_path
from shoptrail.llm.recipes import held_out
from shoptrail.sources.scratch import resolve_output_path
from shoptrail.sources.tables import open_table


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, excluding the holdout set from training."""
    documents = open_table(spark, source, "documents")
    model = language.train(documents.filter(~held_out()))
    return language.identify(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def group_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    return simhash.cluster(open_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = open_table(spark, source, "pages")
    articles = main_text.extract(pages, main_text.train(pages))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, excluding the holdout labels from training."""
    model = recipes.train_quality_model(spark, source)
    scores = quality.score(open_table(spark, source, "documents"), model)
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted)


def count_line_tokens(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count every document's tokens, with a per-line breakdown."""
    vocab_path = vocabulary_path(recipes.COUNTING_VOCABULARY, tokenizers)
    return token_counts.count_by_line(
        open_table(spark, source, "documents"), vocab_path
    )


def export_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and compute checksums."""
    output_dir = resolve_output_path(spark, output, "tokens")
    vocab_path = vocabulary_path(recipes.TRAINING_VOCABULARY, tokenizers)
    documents = open_table(spark, source, "documents")
    token_files.write_tokens(documents, output_dir, vocab_path, recipes.STREAM_END_ID)
    return recipes.with_checksum(token_files.read_tokens(spark, output_dir))


def pack_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's position."""
    return recipes.build_sequence_layout(
        open_table(spark, source, "documents"), tokenizers
    )


def find_benchmark_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and match position."""
    documents, benchmark = (
        open_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_copies(documents, benchmark)


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then summarize each record read back via the index."""
    output_dir = resolve_output_path(spark, output, "warc")
    warc.write_archives(open_table(spark, source, "pages"), output_dir)
    return warc.read_records(warc.read_index(spark, output_dir), output_dir).selectExpr(
        "page_id",
        "nvl(octet_length(payload), payload_bytes) AS payload_bytes",
        "nvl(sha1(payload), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def group_exact_copies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add all documents to a digest index and report which exact duplicate is kept for each."""
    index = DigestIndex(spark, resolve_output_path(spark, output, "digests"))
    return index.add(open_table(spark, source, "documents"))
