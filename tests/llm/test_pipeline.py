"""Tests that the pipeline removes only the injected low-quality, duplicate and contaminated rows."""

from collections import Counter

import corpus_pipeline
from shoptrail.sources.scratch import materialize
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, read_table_rows


def test_each_stage_removes_expected_documents_and_handles_edge_cases(
    spark, medium, encode
):
    texts = dict(read_table_rows(medium, "documents", "doc_id", "text"))
    benchmark_texts = [text for (text,) in read_table_rows(medium, "benchmark", "text")]
    labels = read_table_rows(medium, "labels", "doc_id", "quality")
    clean_texts = [
        texts[n]
        for n, label in labels
        if label and not any(item in texts[n] for item in benchmark_texts)
    ]
    long_text = " ".join(clean_texts[:60])
    text_a = " ".join(clean_texts[60:63])
    text_b = " ".join(clean_texts[63:66])
    injected = {
        100: text_a.upper().replace(" ", "!! "),
        101: text_a,
        102: text_a,
        103: long_text,
        104: f"{long_text} Indeed.",
        105: f"{text_b} {benchmark_texts[0]} {clean_texts[66]}",
        106: text_b,
    }
    df = input_df = make_documents_df(spark, [*injected.items(), *EDGE_CASE_DOCUMENTS])
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, medium))
        assert df.columns == input_df.columns and df.exceptAll(input_df).isEmpty()
        removed_ids.append(
            injected.keys() - {row.doc_id for row in df.select("doc_id").collect()}
        )
    assert removed_ids == [{100}, {100, 101}, {100, 101, 104}, {100, 101, 104, 105}]
    expected = Counter()
    for doc_id, text in rows_of(df.select("doc_id", "text")):
        expected[doc_id] += len(encode(text)) + 1
    packed_df = corpus_pipeline.STAGES[-1][1](spark, df, medium)
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected


def test_every_stage_handles_empty_input(spark, small, no_documents):
    assert all(
        stage(spark, no_documents, small).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_end_to_end_run_packs_most_documents_without_duplicates(spark, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small).collect()}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
