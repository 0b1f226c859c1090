"""Tests for Smith-Waterman alignment and the detection of injected benchmark contamination."""

import random
import re

import numpy as np
import pytest

from shoptrail.llm import decontamination, jobs
from shoptrail.llm.decontamination import GAP, MATCH, MISMATCH
from shoptrail.sources.tables import open_table, create_local_dataframe
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b != 0 else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(0)
    items = rng.integers(1, 6, (60, 12))
    passages = rng.integers(1, 6, (60, 30))
    items[::2, 7:] = passages[::3, 20:] = 0
    alignments = zip(*decontamination.smith_waterman(items, passages))
    for item, passage, (score, start, end) in zip(items, passages, alignments):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )
        assert reference_score(item, passage[start + 1 : end]) < score


def test_job_returns_exactly_the_contaminated_documents(spark, medium):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        n: normalize(text)
        for n, text in read_table_rows(medium, "benchmark", "item_id", "text")
    }
    texts = {
        n: normalize(text)
        for n, text in read_table_rows(medium, "documents", "doc_id", "text")
    }
    expected = [
        (n, item, 1) for n in texts for item in items if items[item] in texts[n]
    ]
    matches = jobs.find_benchmark_copies(spark, medium).collect()
    assert matches and sorted(row[:3] for row in matches) == expected


def test_seeded_search_has_high_recall_against_exhaustive_alignment(spark, large):
    rng = random.Random(0)
    items = dict(read_table_rows(large, "benchmark", "item_id", "text"))
    words = {n: re.findall(r"\w+", text.lower()) for n, text in items.items()}

    def perturb_word(word):
        return rng.choices([[word], [], ["other"], [word, "extra"]], [80, 5, 10, 5])[0]

    copies = {
        n: [token for word in words[n] for token in perturb_word(word)] for n in items
    }
    min_scores = {n: MATCH * min(max(len(words[n]) / 2, 8), 13) for n in items}
    expected = {
        (-n - 1, n)
        for n in items
        if reference_score(words[n], copies[n]) >= min_scores[n]
    }
    injected_df = create_local_dataframe(
        spark, [(-n - 1, " ".join(copies[n])) for n in items], ITEMS_SCHEMA
    )
    corpus = (
        open_table(spark, large, "documents")
        .select("doc_id", "text")
        .union(injected_df)
    )
    matches = decontamination.find_copies(corpus, open_table(spark, large, "benchmark"))
    pairs = {row[:2] for row in matches.filter("doc_id < 0").collect()}
    assert pairs <= expected and len(pairs) >= 0.99 * len(expected) > 190


@pytest.mark.parametrize("sharers", [16, 17, 300])
def test_shared_passage_flags_same_documents_regardless_of_item_count(
    unmerged, sharers
):
    # The passage, its edited copy and the questions are synthetic test data.
    words = generate_text(0, 40).split()
    passage = " ".join(words)
    variant = " ".join([*words[:20], "other", *words[21:]])
    items = [
        (n, f"{passage} {generate_text(n + 1, 6, 'ka ko ku')}") for n in range(sharers)
    ]
    texts = [
        (1, passage),
        (2, variant),
        (3, " ".join(words[:12])),
        (4, generate_text(1, 40)),
    ]
    matches = decontamination.find_copies(
        make_documents_df(unmerged, texts),
        create_local_dataframe(unmerged, items, ITEMS_SCHEMA),
    )
    scores = {1: 40 * MATCH, 2: 39 * MATCH + MISMATCH}
    expected = [(doc, item, scores[doc]) for doc in scores for item in range(sharers)]
    assert sorted(matches.select("doc_id", "item_id", "score").collect()) == expected


def test_near_duplicate_items_are_aligned_separately(spark):
    shared_text = generate_text(0, 40)
    items = {n: f"{shared_text} {generate_text(n, 6)}" for n in range(1, 50)}
    items |= {n: f"{generate_text(n, n % 7)} {shared_text}" for n in range(50, 70)}
    texts = {1: shared_text, 2: items[7], 3: f"{generate_text(99, 30)} {items[55]}"}
    matches = decontamination.find_copies(
        make_documents_df(spark, texts.items()),
        create_local_dataframe(spark, items.items(), ITEMS_SCHEMA),
    ).collect()
    assert sorted(row[:2] for row in matches) == [
        (doc, item) for doc in texts for item in items
    ]
    assert {(2, 7, 1), (3, 55, 1)} <= {row[:3] for row in matches}
    for row in matches:
        text = texts[row.doc_id]
        parts = items[row.item_id], text, text[row.start : row.end]
        item_words, doc_words, span_words = (re.findall(r"\w+", part) for part in parts)
        assert (
            row.score
            == reference_score(item_words, doc_words)
            == reference_score(item_words, span_words)
        )
        assert row.similarity == row.score / (MATCH * len(item_words))


def make_text_with_trigram_contexts(words, offsets, num_contexts) -> str:
    """Build synthetic text with the trigram at each offset in ``num_contexts`` distinct contexts."""
    return " ".join(
        f"before{n} {' '.join(words[offset : offset + 3])} after{n} {'and so on ' * 3}"
        for offset in offsets
        for n in range(num_contexts)
    )


def test_seeds_cover_item_spans_with_frequent_trigrams(spark):
    # The item and its edited copies are synthetic test data.
    words = generate_text(1, 60).split()
    texts = {
        shift: " ".join(
            "other" if n % 5 == shift else word for n, word in enumerate(words[:25])
        )
        for shift in range(5)
    }
    texts |= {
        5: " ".join(words[:13]),
        6: make_text_with_trigram_contexts(words, range(25), 40),
    }
    matches = decontamination.find_copies(
        make_documents_df(spark, texts.items()),
        create_local_dataframe(spark, [(1, " ".join(words))], ITEMS_SCHEMA),
    )
    assert sorted(row.doc_id for row in matches.collect()) == list(range(6))


def test_seed_rarity_threshold_scales_with_corpus_size(spark):
    # The copy is synthetic test data, edited so that only isolated trigrams remain intact.
    words = generate_text(1, 40).split()
    edited_text = " ".join(
        "other" if n % 4 == 3 else word for n, word in enumerate(words)
    )
    texts = [
        (-1, edited_text),
        (-2, make_text_with_trigram_contexts(words, range(0, 40, 4), 30)),
    ]
    filler_df = spark.range(100).selectExpr(
        "id AS doc_id", "repeat('x ', 100000) AS text"
    )
    matches = decontamination.find_copies(
        filler_df.union(create_local_dataframe(spark, texts, ITEMS_SCHEMA)),
        create_local_dataframe(spark, [(1, " ".join(words))], ITEMS_SCHEMA),
    )
    assert [row[:2] for row in matches.collect()] == [(-1, 1)]


def test_detects_edited_and_duplicated_leaks_but_ignores_common_phrases(unmerged):
    common_phrase = "which of the following is true"
    words = generate_text(1, 30).split()
    long_item_words = generate_text(2, 900).split()
    items = [
        (1, f"{common_phrase} {' '.join(words)}"),
        (2, " ".join(long_item_words)),
        (3, "天气很好我们去公园"),
    ]
    reworded = " ".join("other" if n % 5 == 4 else word for n, word in enumerate(words))
    leaks = {
        0: items[0][1].upper().replace(" ", " -\n"),
        1: " ".join([*words[:8], "an", "aside", *words[8:15], *words[17:]]),
        2: " ".join(long_item_words[500:520]),
        3: "他说天气很好，我们去公园吧",
        **dict.fromkeys(range(100, 400), reworded),
    }
    clean_texts = {4: " ".join(reversed(words)), 5: " ".join(words[:6]), 6: "天气很好"}
    clean_texts |= dict.fromkeys(range(500, 600), common_phrase)
    texts = {
        n: f"😀 {generate_text(1000 + n, 3 * (n % 100))} {text} {generate_text(2000 + n, 20)}"
        for n, text in (leaks | clean_texts).items()
    }
    matches = decontamination.find_copies(
        make_documents_df(unmerged, texts.items()),
        create_local_dataframe(unmerged, items, ITEMS_SCHEMA),
    )
    rows = {row.doc_id: row for row in matches.collect()}
    assert {n: row.item_id for n, row in rows.items()} == dict.fromkeys(leaks, 1) | {
        2: 2,
        3: 3,
    }
    for n in (0, 1, 2):
        assert texts[n][rows[n].start : rows[n].end] == leaks[n].rstrip(",.")
    assert rows[0].similarity == 1 and rows[1].score == 28 * MATCH + 4 * GAP


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (None, generate_text(1, 60)),
        (1, None),
        (2, ""),
        (3, "one two"),
        *[(4, generate_text(2, 30))] * 2,
    ]
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    benchmark = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    matches = rows_of(decontamination.find_copies(documents, benchmark))
    assert [row[:3] for row in matches] == [(-9, None, 1), (8, None, 1), (None, 4, 1)]
    clean_df = decontamination.drop_contaminated(documents, benchmark)
    assert rows_of(clean_df) == rows_of(documents.filter("doc_id NOT IN (-9, 8)"))


def test_empty_benchmark_keeps_all_documents(spark):
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    benchmark = create_local_dataframe(spark, [], ITEMS_SCHEMA)
    assert decontamination.drop_contaminated(documents, benchmark).count() == len(
        EDGE_CASE_DOCUMENTS
    )
