"""Main-text extraction with a recurrent block labeller (based on Leonhardt et al., 2020).

A page is represented as a sequence of leaf blocks. Each block's feature vector combines its tag
path names, hashed words and a few layout features. A bidirectional LSTM processes the sequence, so
each block is classified with the whole page as context.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import chain, compress
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.fitting import Adam, sample_texts
from shoptrail.llm.html_blocks import Block, compute_ancestor_distances
from shoptrail.llm.lstm import BiLstm
from shoptrail.llm.page_labels import (
    Example,
    LayoutGenerator,
    mask_roles,
    label_by_markup,
)
from shoptrail.llm.page_roles import CUES, read_blocks
from shoptrail.llm.words import LETTERS_AND_DIGITS, hash_to_bucket, split_words
from shoptrail.llm.workers import Columns, map_slices, to_python_strings

_MAX_PATH_NAMES = 192
# Upweight path names so that an explicit role in the markup dominates the other features.
_PATH_WEIGHT = 2
_WORD_BITS = 8
# Per-step weight decay for word embeddings, so only consistently predictive words retain weight.
_WORD_DECAY = 0.98
_NUM_LAYOUT_FEATURES = 14
_INPUT_SIZE = 32
_HIDDEN_SIZE = 24
_PAGES_PER_STEP = 24
# Batch size for building feature vectors, and maximum training sequence length, both in blocks.
_BLOCKS_PER_BATCH = 4096
_TRAINING_BLOCKS = 100


@dataclass
class BlockLabeller:
    """An embedding layer and LSTM that label blocks. ``names`` maps path names to columns."""

    names: dict[str, int]
    embeddings: np.ndarray
    lstm: BiLstm

    def main_blocks(self, pages: list[str]) -> list[list[str]]:
        """Return the text of the article blocks in each HTML page."""
        known_names = CUES.union(self.names)
        blocks_by_page = [read_blocks(html, known_names) for html in pages]
        blocks = list(chain.from_iterable(blocks_by_page))
        layout_features = np.concatenate(
            list(map(_compute_layout_features, blocks_by_page))
        )
        inputs = np.empty((len(blocks), _INPUT_SIZE), np.float32)
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            batch = slice(start, start + _BLOCKS_PER_BATCH)
            inputs[batch] = (
                _build_feature_vectors(
                    blocks[batch], layout_features[batch], self.names
                )
                @ self.embeddings
            )
        lengths = np.array(list(map(len, blocks_by_page)))
        predictions = np.split(
            self.lstm.logits(inputs, lengths) > 0, np.cumsum(lengths)[:-1]
        )
        return [
            [block.text for block in compress(*page)]
            for page in zip(blocks_by_page, predictions)
        ]


def train(
    pages: DataFrame,
    max_pages: int = 300,
    max_chars: int = 3_000_000,
    layouts: int = 1500,
    steps: int = 500,
) -> BlockLabeller:
    """Train a labeller on at most ``max_pages`` whole pages and ``max_chars`` characters in total.

    Labels come from the markup, and the article text is reused to generate ``layouts`` additional
    synthetic pages. If no page marks up its article, the synthetic pages use random words.
    """
    rng = Random(0)
    sample = sample_texts(
        pages.selectExpr("0 AS label", "html AS text"), max_pages, max_chars
    )
    examples = _label_pages(sample.texts)
    paragraphs = [block.text for page in examples for block in compress(*page)]
    generator = LayoutGenerator(
        [text for text in paragraphs if len(text) < 1500] or _generate_filler_text(rng),
        rng,
    )
    examples += [generator.example() for _ in range(layouts)]
    return fit([mask_roles(example, rng) for example in examples], steps)


def fit(examples: list[Example], steps: int) -> BlockLabeller:
    """Fit a labeller to pages whose blocks were labelled from markup or by hand."""
    rng = np.random.default_rng(0)
    path_vocab = _build_path_vocabulary([blocks for blocks, _ in examples])
    sequences = []
    for blocks, labels in examples:
        layout_features = _compute_layout_features(blocks)
        for start in range(0, len(blocks), _TRAINING_BLOCKS):
            chunk = slice(start, start + _TRAINING_BLOCKS)
            vectors = _build_feature_vectors(
                blocks[chunk], layout_features[chunk], path_vocab
            )
            sequences.append((vectors, np.array(labels[chunk], np.float32)))
    embeddings = rng.normal(0, 0.02, (sequences[0][0].shape[1], _INPUT_SIZE)).astype(
        np.float32
    )
    lstm = BiLstm(_INPUT_SIZE, _HIDDEN_SIZE, rng)
    optimiser = Adam(
        [embeddings, *lstm.parameters()], rate=0.02, steps=steps, floor=1e-5
    )
    for batch_indices in rng.integers(len(sequences), size=(steps, _PAGES_PER_STEP)):
        vectors, labels = zip(*(sequences[i] for i in batch_indices))
        lengths = np.array(list(map(len, labels)))
        tiles = _tile_rows(np.vstack(vectors))
        inputs = (tiles @ embeddings).reshape(-1, _INPUT_SIZE)[: lengths.sum()]
        grad_inputs, grad_lstm = lstm.gradients(inputs, lengths, np.concatenate(labels))
        optimiser.descend([(tiles.mT @ _tile_rows(grad_inputs)).sum(0), *grad_lstm])
        embeddings[len(path_vocab) : -_NUM_LAYOUT_FEATURES] *= _WORD_DECAY
    return BlockLabeller(path_vocab, embeddings, lstm)


def extract(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace and line breaks in a block collapse to one space,
    and blocks are separated by a blank line. Null HTML or a page without an article gives ``""``.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            "\n\n".join(blocks)
            for blocks in broadcast_model.value.main_blocks(
                to_python_strings(batch["html"])
            )
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    input_df = pages.select("page_id", "url", "html")
    return map_slices(
        input_df, extract_batch, "page_id bigint, url string, text string", "html"
    )


def _label_pages(pages: list[str]) -> list[Example]:
    examples = ((blocks, label_by_markup(blocks)) for blocks in map(read_blocks, pages))
    return [(blocks, labels) for blocks, labels in examples if any(labels)]


def _tile_rows(rows: np.ndarray) -> np.ndarray:
    """Pad and split rows into tiles small enough to avoid NumPy's high threading overhead."""
    return np.pad(rows, ((0, -len(rows) % 16), (0, 0))).reshape(-1, 16, rows.shape[1])


def _generate_filler_text(rng: Random) -> list[str]:
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(2000)
    ]
    return [
        " ".join(rng.choices(words, k=rng.randint(3, 90))) + "." for _ in range(500)
    ]


def _build_path_vocabulary(pages: list[list[Block]]) -> dict[str, int]:
    counts = Counter(
        name for page in pages for name in set().union(*(b.path for b in page))
    )
    ranked = sorted(counts, key=lambda name: (name not in CUES, -counts[name], name))
    return {name: column for column, name in enumerate(ranked[:_MAX_PATH_NAMES])}


def _compute_layout_features(blocks: list[Block]) -> np.ndarray:
    """Compute layout features for each block of a page.

    Features cover length, link density, punctuation, nesting and the parent's share of the text.
    They also include the DOM position relative to the headline and the anchor (the longest block
    in the element with the most non-link text), and whether the block is a sibling of the anchor
    with matching markup.
    """
    if not blocks:
        return np.empty((0, _NUM_LAYOUT_FEATURES), np.float32)
    texts, paths, *numeric_fields = zip(*blocks)
    parents, depths, shared_depths, _, link_density = map(np.array, numeric_fields)
    lengths = np.array(list(map(len, texts)))
    non_link_chars = lengths * (1 - link_density)
    parent_chars = np.bincount(parents, non_link_chars)[parents]
    anchor = np.lexsort([non_link_chars, parent_chars])[-1]
    is_paragraph = np.array(["p" in path for path in paths])
    headlines = [i for i, path in enumerate(paths) if "h1" in path]
    headline = max(headlines, key=parent_chars.__getitem__, default=anchor)
    headline_distances = compute_ancestor_distances(blocks, headline)
    features = [
        np.log(lengths) / 2 - 2,
        link_density,
        [text[-1] in ".!?。" for text in texts],
        ["©" in text for text in texts],
        np.minimum(depths - shared_depths, 4) / 2,
        np.minimum(np.append(0, depths[:-1]) - shared_depths, 4) / 2,
        parent_chars / (non_link_chars.sum() + 1),
        parent_chars == parent_chars.max(),
        np.clip(depths - depths[anchor], -3, 3) / 2,
        compute_ancestor_distances(blocks, anchor) == 0,
        _PATH_WEIGHT
        * ((parents == parents[anchor]) & (is_paragraph == is_paragraph[anchor])),
        headline_distances == 0,
        np.minimum(headline_distances, 4) / 2,
        np.arange(len(blocks)) >= headline,
    ]
    return np.array(features, np.float32).T


def _build_feature_vectors(
    blocks: list[Block], layout_features: np.ndarray, path_vocab: dict[str, int]
) -> np.ndarray:
    path_to_id: dict[frozenset[str], int] = {}
    path_ids = [path_to_id.setdefault(block.path, len(path_to_id)) for block in blocks]
    path_features = np.zeros((len(path_to_id), len(path_vocab)), np.float32)
    for path, path_id in path_to_id.items():
        path_features[
            path_id, [path_vocab[name] for name in path if name in path_vocab]
        ] = _PATH_WEIGHT
    words = split_words(
        [block.text for block in blocks], LETTERS_AND_DIGITS, fold_case=True
    )
    flat_indices = (words.owners() << _WORD_BITS) + hash_to_bucket(
        words.hashes, _WORD_BITS
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) << _WORD_BITS).reshape(
        len(blocks), -1
    )
    # Smooth term frequencies to downweight short blocks, which carry little signal.
    term_freqs = counts.astype(np.float32) / (
        np.diff(words.bounds())[:, None] + 8
    ).astype(np.float32)
    return np.hstack([path_features[path_ids], term_freqs, layout_features])
