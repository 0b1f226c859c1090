"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All
stages except the last filter rows and preserve every column. Null text is treated as empty, a null
``doc_id`` is treated as a regular id, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import decontamination, quality, recipes, simhash
from shoptrail.llm.digest_index import DigestIndex
from shoptrail.sources.scratch import new_scratch_path, self_contained
from shoptrail.sources.tables import open_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7, or all if the source has no labels."""
    return quality.filter_by_quality(docs, recipes.train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ``doc_id``."""
    return DigestIndex(spark, new_scratch_path(spark, "digests")).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster linked by SimHash Hamming distance <= 2."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, open_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    return recipes.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source's ``documents`` table.

    Each stage's output is written to the shared directory as Parquet and read back, after which
    the stage's intermediate tables are released.
    """
    docs = open_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = self_contained(partial(stage, spark))(docs, sf_dir)
    return docs
