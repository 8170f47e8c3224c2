"""Extract the main text of web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks. A block's features are the tags and class names
on its DOM path, its hashed words and a few layout statistics. A bidirectional LSTM runs over the
sequence and classifies each block as main content or boilerplate.

A null or empty page produces empty text. Each row produces one result, regardless of its id and
URL. Other columns are ignored, and empty input produces empty output.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from bankfolio.llm.buffers import ALPHANUMERIC, Words, segment_ids
from bankfolio.llm.fitting import Adam, minibatches
from bankfolio.llm.frames import map_texts, text_of
from bankfolio.llm.html_blocks import Page, parse_page
from bankfolio.llm.lstm import BiLSTM

_MAX_PATH_FEATURES = 256
_WORD_BUCKETS = 64
_NUM_LAYOUT_FEATURES = 8
_NAME_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden""",
    re.I,
)


def _element_features(tag: str, attributes: str) -> set[str]:
    """Return an element's features: its tag, class/id/role/itemprop tokens and hidden flag."""
    # Page-level names, such as "has-sidebar", carry no information about individual blocks.
    names = (
        "" if tag in ("html", "body") else " ".join(_NAME_ATTRIBUTE.findall(attributes))
    )
    features = {
        f"<{tag}>",
        *(token.lower().removesuffix("s") for token in _NAME_PART.findall(names)),
    }
    return features | {"hidden"} if _HIDDEN_ATTRIBUTE.search(attributes) else features


def _path_vectors(pages: Sequence[Page], vocabulary: Sequence[str]) -> np.ndarray:
    """Multi-hot encode the `vocabulary` features present on each block's DOM path."""
    feature_bits = {feature: 1 << i for i, feature in enumerate(vocabulary)}
    element_masks, packed = {}, []
    for page in pages:
        path_masks = [0]
        for parent, tag, attributes, _ in page.elements[1:]:
            if (tag, attributes) not in element_masks:
                element_masks[tag, attributes] = sum(
                    feature_bits.get(f, 0) for f in _element_features(tag, attributes)
                )
            path_masks.append(path_masks[parent] | element_masks[tag, attributes])
        packed += [
            path_masks[block.element].to_bytes(_MAX_PATH_FEATURES // 8)
            for block in page.blocks
        ]
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(
        -1, _MAX_PATH_FEATURES
    )


def _word_vectors(texts: list[str]) -> np.ndarray:
    """Return a length-normalised, hashed bag-of-words vector for each block."""
    words = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC)
    flat_indices = segment_ids(words.bounds) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return np.divide(counts, words.counts[:, None] + 1, dtype=np.float32)


def _layout_features(page: Page) -> np.ndarray:
    """Compute block features such as length, link density, DOM position and sibling text length."""
    if not page.blocks:
        return np.zeros((0, _NUM_LAYOUT_FEATURES))
    element_indices, texts, link_densities, closed_levels = zip(*page.blocks)
    parents, _, _, depths = zip(*(page.elements[i] for i in element_indices))
    char_counts = [len(text) for text in texts]
    sibling_chars = np.bincount(parents, char_counts)[list(parents)]
    features = [
        np.log1p(char_counts) / 6,
        link_densities,
        [text[-1] in ".!?" for text in texts],
        np.minimum(closed_levels, 4) / 2,
        np.minimum(np.subtract(depths, (0, *depths[:-1])) + closed_levels, 4) / 2,
        np.equal(parents, (-1, *parents[:-1])),
        sibling_chars / sum(char_counts),
        sibling_chars == sibling_chars.max(),
    ]
    return np.array(features).T


def _block_vectors(pages: Sequence[Page], vocabulary: Sequence[str]) -> np.ndarray:
    texts = [block.text for page in pages for block in page.blocks]
    layout_vectors = np.concatenate([_layout_features(page) for page in pages])
    return np.hstack(
        [_path_vectors(pages, vocabulary), _word_vectors(texts), layout_vectors],
        dtype=np.float32,
    )


@dataclass(frozen=True)
class BlockLabeller:
    """A BiLSTM block classifier. `cues` holds the most frequent path features seen in training."""

    cues: tuple[str, ...]
    network: BiLSTM

    def __call__(self, sources: Sequence[str]) -> list[str]:
        """Return the main text of each page."""
        pages = [parse_page(source) for source in sources]
        lengths = np.array([len(page.blocks) for page in pages])
        is_main = self.network(_block_vectors(pages, self.cues), lengths) > 0
        return [
            " ".join(block.text for block in compress(page.blocks, page_mask))
            for page, page_mask in zip(pages, np.split(is_main, np.cumsum(lengths)))
        ]


def fit_block_labeller(
    examples: Sequence[tuple[str, Collection[str]]],
    hidden_size: int = 16,
    steps: int = 400,
    batch_size: int = 32,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block labeller on in-memory (HTML, main block texts) examples."""
    pages = [parse_page(source) for source, _ in examples]
    labelled_pages = zip(pages, (set(main_texts) for _, main_texts in examples))
    labels = [
        np.array([block.text in main_texts for block in page.blocks])
        for page, main_texts in labelled_pages
    ]
    element_counts = Counter(
        (e.tag, e.attributes) for page in pages for e in page.elements[1:]
    )
    feature_counts = Counter()
    for element_key, count in element_counts.items():
        feature_counts.update(
            dict.fromkeys(sorted(_element_features(*element_key)), count)
        )
    vocabulary = tuple(
        feature
        for feature, count in feature_counts.most_common(_MAX_PATH_FEATURES)
        if count > 2
    )

    vectors = [_block_vectors([page], vocabulary).astype(np.float16) for page in pages]
    lengths = np.array([len(page_labels) for page_labels in labels])
    rng = np.random.default_rng(seed)
    network = BiLSTM.initial(vectors[0].shape[1], hidden_size, rng)
    optimiser = Adam(network.weights, 0.04, steps, decay=0.03)
    for batch_indices in minibatches(len(pages), batch_size, steps, rng):
        inputs = np.concatenate([vectors[i] for i in batch_indices], dtype=np.float32)
        targets = np.concatenate([labels[i] for i in batch_indices])
        optimiser.step(network.gradients(inputs, lengths[batch_indices], targets))
    return BlockLabeller(vocabulary, network)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the main `text` and its length `n_chars` from each (`page_id`, `url`, `html`) row."""

    def extract(sources: pa.Array) -> list[list[str]]:
        return [labeller(sources.to_pylist())]

    extracted_df = map_texts(
        pages, ["page_id", "url"], text_of("html"), extract, "text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
