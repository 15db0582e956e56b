"""Extract the main text of web pages with a recurrent block labeller.

A page is modelled as a sequence of leaf blocks. Each block is represented by its tag path and
hashed words, and a bidirectional LSTM labels it using the whole page as context (Leonhardt et al.,
2020). No manual annotation is needed: weak labels come from the markup of sampled pages. Declared
roles are masked in some training examples so the model generalises to pages without semantic
markup.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bilstm import BiLstm, Example, train
from tillbook.llm.frames import bounded_sample, configure_arrow_batches
from tillbook.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    ElementRole,
    extract_leaf_blocks,
)
from tillbook.llm.ragged import sizes_to_offsets, runs
from tillbook.llm.words import word_hashes

# Maximum number of training pages, and of blocks per page.
SAMPLE_PAGES = 400
SAMPLE_BLOCKS = 256

TRAINING_STEPS = 200
HIDDEN_UNITS = 24

_PAGES_PER_BATCH = 16
_PATH_DEPTH = 4

# Position of each feature group in a block's feature vector.
_DECLARED = slice(0, 3)
_PATH = slice(3, 67)
_WORDS = slice(67, 99)
_SHAPE = slice(99, 105)
_CONTEXT_FEATURES = slice(_SHAPE.stop - 2, _SHAPE.stop)
_NUM_FEATURES = _SHAPE.stop
_LABEL, _TRUST = _NUM_FEATURES, _NUM_FEATURES + 1
_ONE_HOT = np.eye(len(ElementRole))

# Sample weight for labels inferred from text density rather than explicit markup.
_HEURISTIC_LABEL_WEIGHT = 0.5


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as main content or boilerplate."""

    network: BiLstm

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a `text` column with all main content blocks of `html`, in order, joined by newlines.

        The text is empty if the page is null or has no main content. Duplicate rows get the same
        result.
        """

        @F.arrow_udf("string")
        def extract_main_text(htmls: pa.Array) -> pa.Array:
            texts = [
                text
                for chunk in runs(htmls)
                for text in self.texts(htmls[chunk].to_pylist())
            ]
            return pa.array(texts, pa.string())

        return configure_arrow_batches(pages_df).withColumn(
            "text", extract_main_text(F.col("html").cast("string"))
        )

    def texts(self, htmls: Sequence[str | None]) -> list[str]:
        pages = [extract_leaf_blocks(html) for html in htmls]
        lengths = np.array([len(blocks) for blocks in pages], np.int64)
        is_main = (
            self.network.probabilities(featurize_blocks(pages), lengths) >= 0.5
        ).tolist()
        return [
            "\n".join(block.text for block in compress(blocks, is_main[start:end]))
            for blocks, (start, end) in zip(
                pages, pairwise(sizes_to_offsets(lengths).tolist())
            )
        ]


def fit_block_labeller(
    pages_df: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_blocks: int = SAMPLE_BLOCKS,
    steps: int = TRAINING_STEPS,
) -> BlockLabeller:
    """Train a labeller on the markup of a bounded sample of `pages_df` (page_id, html).

    If the sample contains no text, the labeller keeps every block.
    """

    @F.arrow_udf("binary")
    def build_examples(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_build_training_example(html.as_py(), sample_blocks) for html in htmls],
            pa.binary(),
        )

    sample_df = bounded_sample(
        pages_df.select("page_id", "html"), sample_pages, by="page_id"
    )
    serialized = sorted(
        row[0]
        for row in sample_df.select(
            build_examples(F.col("html").cast("string"))
        ).collect()
    )
    examples = [
        np.frombuffer(data, np.float32).reshape(-1, _NUM_FEATURES + 2)
        for data in serialized
        if data
    ]
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(_NUM_FEATURES, HIDDEN_UNITS, rng)
    if not examples:
        return BlockLabeller(
            BiLstm({name: 0 * values for name, values in network.weights.items()})
        )

    def sample_batch() -> list[Example]:
        return [
            _augment_example(examples[index], rng)
            for index in rng.choice(len(examples), _PAGES_PER_BATCH)
        ]

    return BlockLabeller(train(network, sample_batch, steps))


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one feature vector per block: role, tag path, hashed words and shape features."""
    blocks = [block for page in pages for block in page]
    features = np.zeros((len(blocks), _NUM_FEATURES), np.float32)
    if not blocks:
        return features
    features[np.arange(len(blocks)), [block.element.part for block in blocks]] = 1
    features[:, _PATH] = [_hash_tag_path(_path(block.element)) for block in blocks]
    features[:, _SHAPE] = [
        shape for page in pages for shape in _compute_shape_features(page)
    ]

    words = word_hashes(pa.array([block.text for block in blocks], pa.large_string()))
    num_buckets = _WORDS.stop - _WORDS.start
    flat_indices = words.owners * num_buckets + (
        words.values % np.uint64(num_buckets)
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * num_buckets).reshape(
        -1, num_buckets
    )
    features[:, _WORDS] = counts / (words.sizes[:, None] + 4)
    return features


def _path(element: Element | None) -> tuple:
    path = []
    while element and len(path) < _PATH_DEPTH:
        path.append((element.tag, element.names))
        element = element.parent
    return tuple(path)


@lru_cache(maxsize=16_384)
def _hash_tag_path(path: tuple) -> np.ndarray:
    """Feature-hash the tags and names on a path, weighting those closer to the block higher."""
    vector = np.zeros(_PATH.stop - _PATH.start, np.float32)
    for distance, (tag, names) in enumerate(path):
        for token in (f"<{tag}>", *names):
            bucket = zlib.crc32(token.encode()) % len(vector)
            vector[bucket] = max(vector[bucket], 0.5 / (1 + distance))
    return vector


def _compute_shape_features(page: Sequence[Block]) -> list[tuple]:
    """Compute each block's length, link density, punctuation, heading and context features."""
    max_text_chars = max((_get_container(block).prose for block in page), default=0) + 1
    return [
        (
            math.log(len(block.text)) / 4 - 1,
            block.link_share,
            block.text[-1] in ".!?",
            block.element.tag in HEADING_TAGS,
            _get_container(block).prose / max_text_chars,
            in_densest,
        )
        for block, in_densest in zip(page, _densest_element_mask(page))
    ]


def _get_container(block: Block) -> Element:
    return block.element.parent or block.element


def _densest_element_mask(page: Sequence[Block]) -> list[bool]:
    """Flag the blocks inside the element whose paragraphs contain the most non-link text."""
    text_chars: dict[Element, float] = {}
    for block in page:
        if block.element.part != ElementRole.BOILERPLATE:
            is_paragraph = block.element.tag == "p" or block.element.tag in HEADING_TAGS
            container = _get_container(block) if is_paragraph else block.element
            text_chars[container] = text_chars.get(container, 0) + len(block.text) * (
                1 - block.link_share
            )
    in_densest = {max(text_chars, key=text_chars.get, default=None): True, None: False}
    for block in page:
        element, path = block.element, []
        while element not in in_densest:
            path.append(element)
            element = element.parent
        in_densest.update(dict.fromkeys(path, in_densest[element]))
    return [in_densest[block.element] for block in page]


def _build_training_example(html: str | None, max_blocks: int) -> bytes:
    """Serialise the features, label and weight of up to `max_blocks` evenly spaced blocks."""
    page = extract_leaf_blocks(html)
    has_article = any(block.element.in_article and _is_content(block) for block in page)
    has_content = any(map(_is_content, page))
    targets = []
    for block, in_densest in zip(page, _densest_element_mask(page)):
        if has_article or block.element.part == ElementRole.BOILERPLATE:
            targets.append((block.element.in_article and _is_content(block), 1.0))
        else:
            in_content = _is_content(block) if has_content else in_densest
            targets.append(
                (in_content and block.link_share < 0.8, _HEURISTIC_LABEL_WEIGHT)
            )
    rows = np.hstack(
        [featurize_blocks([page]), np.array(targets, np.float32).reshape(-1, 2)]
    )
    return rows[:: len(page) // max_blocks + 1].tobytes()


def _is_content(block: Block) -> bool:
    return block.element.part == ElementRole.CONTENT


def _augment_example(example: np.ndarray, rng: np.random.Generator) -> Example:
    """Randomly perturb a page to mimic other sites and avoid overfitting to any single feature."""
    rows = example.copy()
    if rng.random() < 0.3 and rows[:, _LABEL].any():
        rows = rows[(rows[:, _LABEL] == 1) | (rng.random(len(rows)) < rng.random())]
    if rng.random() < 0.3:
        rows[:, _DECLARED] = _ONE_HOT[ElementRole.UNDECLARED]
    else:
        # Comments and notices can resemble the article and be longer, but markup identifies them.
        for _ in range(rng.integers(4)):
            negatives = rows[rng.integers(len(rows)) :][: rng.integers(1, 6)].copy()
            negatives[:, _DECLARED], negatives[:, _LABEL] = (
                _ONE_HOT[ElementRole.BOILERPLATE],
                0,
            )
            rows = np.insert(rows, rng.integers(len(rows) + 1), negatives, axis=0)
        noise_mask = (rows[:, ElementRole.UNDECLARED] == 0) & (
            rng.random(len(rows)) < 0.3
        )
        rows[noise_mask, _CONTEXT_FEATURES] = rng.integers(
            2, size=(noise_mask.sum(), 2)
        )
    if rng.random() < 0.5:
        rows[:, _PATH] = rng.permutation(rows[:, _PATH], axis=1)
    return rows[:, :_NUM_FEATURES], rows[:, _LABEL], rows[:, _TRUST]
