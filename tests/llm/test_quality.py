"""Tests for the quality classifier on held-out labels and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import jobs, quality, recipes
from shoptrail.sources.tables import open_table, create_local_dataframe
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed: int, words: int = 80) -> str:
    return generate_text(seed, words).upper().replace(" ", "!! ")


def stuttered(seed: int) -> str:
    return " ".join(word for word in generate_text(seed, 8).split() for _ in range(10))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(n, 80) for n in range(58)),
        *map(shouted, range(9)),
        *map(stuttered, range(9)),
    ]
    labels = [(n, int(n < 58)) for n in range(len(texts))] + [(0, None), (1, 7)]
    documents_df = make_documents_df(spark, enumerate(texts))
    return quality.train(
        documents_df, create_local_dataframe(spark, labels, LABELS_SCHEMA), steps=2000
    )


def test_predicts_held_out_labels(spark, medium):
    true_labels = dict(read_table_rows(medium, "labels", "doc_id", "quality"))
    rows = jobs.score_quality(spark, medium).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    flipped_quality = when(recipes.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = open_table(spark, small, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    open_table(spark, small, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual, baseline = (
        recipes.train_quality_model(spark, source) for source in (str(tmp_path), small)
    )
    assert (actual.embeddings == baseline.embeddings).all() and (
        actual.bias == baseline.bias
    ).all()


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    text_with_clean_prefix = f"{generate_text(300, 500)} {shouted(301, 20_000)}"
    rows = enumerate(
        [
            generate_text(200, 40),
            shouted(201),
            stuttered(202),
            text_with_clean_prefix,
            generate_text(203, 9000),
        ]
    )
    documents_df = make_documents_df(spark, rows)
    filtered_df = quality.filter_by_quality(documents_df, model)
    assert rows_of(filtered_df) == rows_of(documents_df.filter("doc_id IN (0, 4)"))


def test_scores_are_independent_of_batching(model):
    texts = ["tare tare", "tare", "", shouted(1), generate_text(9, 5)]
    assert np.allclose(model.scores(texts), [model.scores([text])[0] for text in texts])


def test_texts_without_words_fall_back_to_class_prior(
    odd_documents, no_documents, model
):
    rows = rows_of(quality.score(odd_documents, model))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert [score for doc_id, score in rows if doc_id in (1, 2, 3)] == pytest.approx(
        [59 / 78] * 3
    )
    assert quality.score(no_documents, model).isEmpty()


def test_untrained_model_keeps_all_documents(spark, odd_documents):
    untrained = quality.train(
        odd_documents,
        create_local_dataframe(odd_documents.sparkSession, [], LABELS_SCHEMA),
    )
    assert set(untrained.scores(["", "any text"])) == {0.5}
    assert quality.filter_by_quality(odd_documents, untrained).count() == len(
        EDGE_CASE_DOCUMENTS
    )
