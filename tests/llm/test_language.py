"""Tests for the language ID CRF against brute force and on held-out and code-switched text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import jobs, language, recipes
from shoptrail.llm.chain import forward_backward
from shoptrail.llm.fitting import sample_texts
from shoptrail.sources.tables import open_table
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ta re on in he st ly ing ble ou",
    "bb": "sch ung keit ge ü ach ein in re",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(None, None, "cc"), (1, "42", "cc"), (2, "unlabelled words", None)]
    return language.train(make_documents_df(spark, rows, LABELLED_SCHEMA), steps=40)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 6, 40)
    scores = rng.normal(0, 2, (3, lengths.sum()))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for end, length in zip(lengths.cumsum(), lengths):
        positions, paths = range(end - length, end), list(
            product(range(3), repeat=length)
        )
        log_scores = [
            scores[p, positions].sum() + sum(transitions[t] for t in pairwise(p))
            for p in paths
        ]
        for path, weight in zip(paths, np.exp(log_scores) / np.exp(log_scores).sum()):
            marginals[path, positions] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    is_start = np.isin(np.arange(lengths.sum()), lengths.cumsum() - lengths)
    posterior = forward_backward(scores, transitions, is_start)
    assert np.allclose(posterior.labels, marginals, atol=1e-4)
    assert np.allclose(posterior.moves, transition_counts, atol=1e-3)


def test_evidence_propagates_through_long_uninformative_sequence():
    scores = np.zeros((2, 2000))
    is_start = np.arange(2000) == 0
    scores[0, 0], switch_prob = 30, 1 / (1 + np.exp(8))
    marginals = forward_backward(scores, 8 * np.eye(2), is_start).labels
    assert np.allclose(
        marginals[0], 0.5 + 0.5 * (1 - 2 * switch_prob) ** np.arange(2000), atol=1e-3
    )


def test_predicts_language_of_held_out_documents(spark, medium):
    true_labels = dict(read_table_rows(medium, "documents", "doc_id", "lang"))
    rows = jobs.identify_languages(spark, medium).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    corrupted_lang = when(recipes.held_out(), "xx").otherwise(col("lang"))
    documents_df = open_table(spark, small, "documents").withColumn(
        "lang", corrupted_lang
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual, baseline = (
        rows_of(jobs.identify_languages(spark, s)) for s in (str(tmp_path), small)
    )
    assert actual == baseline


def test_spans_match_language_boundaries(spark, model):
    segments = [
        generate_text(100 + n, 25, SYLLABLES[lang])
        for n, lang in enumerate(["aa", "bb", "aa"])
    ]
    text = "😀 " + " ".join(segments)
    spans_df = language.detect_spans(
        make_documents_df(spark, [(1, text), (2, None)]), model
    ).sort("start")
    assert [(row.lang, text[row.start : row.end]) for row in spans_df.collect()] == [
        (lang, segment.rstrip(",."))
        for lang, segment in zip(["aa", "bb", "aa"], segments)
    ]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 4000, SYLLABLES['aa'])} {generate_text(2, 12_000, SYLLABLES['bb'])}"
    [row] = language.identify(make_documents_df(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_edge_cases_get_known_language_or_undetermined(
    odd_documents, no_documents, model
):
    rows = rows_of(language.identify(odd_documents, model))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and model.languages == ["aa", "bb"]
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0) for n in (1, 2, 3, 4)
    ]
    assert all(0.5 <= score <= 1 for _, lang, score in rows if lang != "und")
    assert language.identify(no_documents, model).isEmpty()


def test_untrained_model_predicts_undetermined(spark, odd_documents):
    untrained = language.train(make_documents_df(spark, [], LABELLED_SCHEMA))
    rows = language.identify(odd_documents, untrained).collect()
    assert {row.lang_pred for row in rows} == {"und"}


def test_sample_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 3, 'rare', 'usual') AS label",
        "repeat(string(if(id % 3 = 0, 0, id)), 9) AS text",
    )
    sample = sample_texts(df, max_rows=100, max_chars=3000)
    assert sample == sample_texts(df.repartition(5), max_rows=100, max_chars=3000)
    assert sample.labels.count("rare") == 3 and 30 <= len(sample.texts) <= 53
    assert sum(map(len, sample.texts)) <= 3000 and sample.totals == {
        "rare": 3,
        "usual": 29_997,
    }
