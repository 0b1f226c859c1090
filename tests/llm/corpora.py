"""Small test corpora. All texts and pages, including the corrupted ones, are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    score kept key row lane _lane lot label length start end offset rank count ids piece seed window
    fingerprint component_id text_hash text_sha256 keep_id item_id sequence_id payload digest size
    original sections
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re on in he st ly ing ble ou"
) -> str:
    """Generate sentences of synthetic words. Different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    tokens = (
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        token + rng.choice(["", "", "", "", "", "", ",", "."]) for token in tokens
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "12 34 ... 😀"),
    (5, "One"),
    (6, "one  TWO"),
    (
        7,
        "Ünï İz ΟΔΟΣ é\u0301 \u0301x 火锅\u3000店\u00a0a\x00b \x1c\x85 it's <|endoftext|>",
    ),
    (8, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (-9, generate_text(1, 60)),
    (None, generate_text(2, 30)),
    (None, generate_text(3, 30)),
    (2**62, "\n\nlines\n\n\nand more lines\n"),
    (11, generate_text(4, 30_000)),
    (12, "x" * 20_000),
]


def make_documents_df(
    spark: SparkSession, rows, schema="doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def make_pages_df(spark: SparkSession, rows) -> DataFrame:
    """Like :func:`make_documents_df`, for rows of ``page_id``, ``url`` and ``html``."""
    return make_documents_df(spark, rows, "page_id bigint, url string, html string")


def read_table_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a source table as tuples, without using Spark."""
    table = pq.read_table(Path(source, f"{table_name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def query_duckdb(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given DataFrames and return its rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()
