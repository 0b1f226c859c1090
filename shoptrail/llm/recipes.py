"""Settings shared by the jobs and the pipeline: the holdout split and the vocabularies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from shoptrail.llm import packing, quality
from shoptrail.llm.encoding import vocabulary_path
from shoptrail.sources.tables import open_table

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
# End-of-document token ids for the token stream and for packed sequences.
STREAM_END_ID = 2
SEQUENCE_END_ID = 1


def held_out() -> Column:
    """Flag the 25% of documents held out from all training, based on a checksum of ``doc_id``."""
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2").alias("held_out")


def train_quality_model(spark: SparkSession, source: str) -> quality.QualityModel:
    """Train the quality classifier on a source's labels, excluding the holdout split."""
    labels = open_table(spark, source, "labels").filter(~held_out())
    return quality.train(open_table(spark, source, "documents"), labels)


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk documents and assign the chunks to sequences, replacing token ids with a checksum."""
    vocab_path = vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    return packing.assign_sequences(
        with_checksum(packing.chunk_documents(documents, vocab_path, SEQUENCE_END_ID))
    )


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace the binary column ``ids`` with ``ids_crc32``."""
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
