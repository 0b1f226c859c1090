"""Tests that every job runs from the CLI and returns its expected columns for all-null input."""

import pytest

from shoptrail import cli
from shoptrail.llm.__main__ import JOBS
from shoptrail.sources.tables import create_local_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
# SHA-1 and SHA-256 of empty input, and CRC-32 of token IDs 1 and 2.
SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
CRC = {1: 0x99F8B879, 2: 0x8B4D1797}

EXPECTED_FOR_NULL_ROW = {
    "identify_languages": [(None, False, "und", 0)],
    "group_near_copies": [(None, "0" * 16, None)],
    "extract_articles": [(None, None, "", 0)],
    "score_quality": [(None, False, 0.5, 0)],
    "count_line_tokens": [(None, 0, "line", 0, 0, 0, 0, 0)],
    "export_token_ids": [(None, 0, 1, CRC[2])],
    "pack_sequences": [(None, 0, 0, 1, CRC[1], 0, 0)],
    "find_benchmark_copies": [],
    "archive_pages": [(None, 0, SHA1, "response", None)],
    "group_exact_copies": [(None, None, 1, True, SHA256)],
}


@pytest.fixture(scope="module")
def blank(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("blank")
    for name, schema in TABLE_SCHEMAS.items():
        null_df = create_local_dataframe(
            spark, [[None] * len(schema.split(","))], schema
        )
        null_df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_all_null_row(spark, blank, tmp_path, job):
    cli.main([job, blank, "--save", str(tmp_path / "saved")], JOBS)
    assert (
        spark.read.parquet(str(tmp_path / "saved")).collect()
        == EXPECTED_FOR_NULL_ROW[job]
    )
