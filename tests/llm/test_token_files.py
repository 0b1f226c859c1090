"""Round-trip tests for token IDs stored in bit-packed files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import jobs, token_files
from shoptrail.llm.encoding import Encoder, load_encoder, vocabulary_path
from shoptrail.sources.tables import create_local_dataframe
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, read_table_rows


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_ranges_round_trip_at_any_bit_width(monkeypatch, bits):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 37)
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 200).astype("<u4")
    stream = pa.BufferOutputStream()
    writer = token_files.TokenWriter(stream, bits)
    writer.add(pa.array([None, -5]), ids[:50], np.array([0, 1, 50]))
    writer.add(pa.array([7]), ids[50:], np.array([0, 150]))
    writer.finish()
    reader = token_files.TokenReader(pa.BufferReader(stream.getvalue()))
    assert (reader.doc_ids.to_pylist(), list(reader.bounds)) == (
        [None, -5, 7],
        [0, 1, 50, 200],
    )
    for start, end in ((0, 200), (36, 38), (37, 50), (49, 130), (199, 200)):
        assert list(reader.read(start, end)) == list(ids[start:end])
    assert len(token_files.pack_bits(ids, bits)) == 25 * bits


def test_rejects_out_of_range_ids_and_truncated_files():
    with pytest.raises(ValueError, match="doesn't fit"):
        token_files.pack_bits(np.array([256]), 8)
    with pytest.raises(ValueError, match="not a complete token file"):
        token_files.TokenReader(pa.BufferReader(bytes(100)))


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from(" \n^'sJΣ1.,\u030c\u0301\u00a0")) | st.text()))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    encoder = load_encoder(vocabulary)
    ids, offsets = encoder.encode(pa.array([None, *texts], pa.string()), 2)
    assert encoder.splitter
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == [
        [*encode(text), 2] for text in [None, *texts]
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n\nand more"
    ids, _ = Encoder(path).encode(pa.array([text]), 0)
    assert list(ids) == [*Tokenizer.from_file(path).encode(text).ids, 0]


def test_job_matches_reference_tokenizer(spark, small, encode, tmp_path):
    expected, start = [], 0
    for doc_id, text in sorted(read_table_rows(small, "documents", "doc_id", "text")):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(
        rows_of(jobs.export_token_ids(spark, small, str(tmp_path))), expected
    )
    stored_bytes = sum(path.stat().st_size for path in tmp_path.glob("tokens/ids/*"))
    assert 2 * start < stored_bytes < 2.02 * start


def test_edge_cases_form_contiguous_stream_with_random_access(
    odd_documents, vocabulary, encode, tmp_path
):
    spark = odd_documents.sparkSession
    output_dir = str(tmp_path / "a b%20c")
    token_files.write_tokens(
        odd_documents, output_dir, vocabulary, end_id=70_000, file_ids=10
    )
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "a b%20c" / "ids" / "0000000-00000-lost.bin").write_bytes(
        b"half a file"
    )
    rows = token_files.read_tokens(spark, output_dir).sort("start").collect()
    expected = [
        (doc_id, [*encode(text), 70_000]) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, decode_token_ids(row)) for row in rows], expected)
    non_null_ids = sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    stream = [token for row in rows for token in decode_token_ids(row)]
    ranges = [
        (0, 1),
        (-5, 3),
        (50, 70_000),
        (50, 70_000),
        (9, 2**60),
        (5, 5),
        (2**50, 2**51),
    ]
    ranges_df = create_local_dataframe(
        spark, [*ranges, (None, 4)], "start bigint, end bigint"
    )
    range_rows = token_files.read_ranges(ranges_df, output_dir).collect()
    assert sorted(
        (row.start, row.end, decode_token_ids(row)) for row in range_rows
    ) == [
        (start, end, stream[max(start, 0) : end])
        for start, end in sorted(set(ranges[:5]))
    ]


def test_empty_table_produces_empty_stream(spark, no_documents, vocabulary, tmp_path):
    token_files.write_tokens(no_documents, str(tmp_path), vocabulary, end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
