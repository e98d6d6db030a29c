"""Split texts into passages and extract a fixed-length feature vector for each passage."""

import string

import numpy as np
import pyarrow as pa

from deskmart.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    owners,
    concat_ranges,
    mix64,
    split_words,
    ngram_hashes,
)

PASSAGE_WORDS = 64

_WORD_BUCKETS = 64
_NGRAM_SIZE = 3
_MAX_WORD_LENGTH = 16

# Classes for the byte histogram. Each punctuation mark has its own class; unlisted bytes map to class 0.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)

# Byte classes, word hash buckets, word lengths, three repetition features, and passage length.
NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_BUCKETS + _MAX_WORD_LENGTH + 3 + 1


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words; a text with no words
    yields one empty passage. Features are the square roots of the relative frequencies of byte
    classes, hashed words, word lengths and repetitions, and of the relative passage length.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = owners(words.bounds)
    positions = np.arange(len(text_ids))
    passage_ids = (
        offsets[text_ids]
        + (positions - words.bounds[text_ids])
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )

    def compute_frequencies(
        passages: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * num_classes + classes, minlength=offsets[-1] * num_classes
        ).reshape(-1, num_classes)
        return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    ngrams = ngram_hashes(
        words.hashes,
        positions,
        np.minimum(words.bounds[text_ids + 1] - positions, _NGRAM_SIZE),
    )
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        positions > words.bounds[text_ids]
    )
    repeat_masks = (
        repeats_previous,
        _duplicate_mask(words.hashes, passage_ids),
        _duplicate_mask(ngrams, text_ids),
    )
    features = [
        compute_frequencies(*_byte_classes(words, passage_ids), len(_BYTE_CLASSES) + 1),
        compute_frequencies(
            passage_ids, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_frequencies(
            passage_ids,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        *(compute_frequencies(passage_ids, mask, 2)[:, 1:] for mask in repeat_masks),
        np.bincount(passage_ids, minlength=offsets[-1])[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), offsets


def _byte_classes(
    words: TokenizedTexts, passage_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage ID and class of every byte in each word, including the byte after the word."""
    sizes = words.ends - words.starts + 1
    return (
        np.repeat(passage_ids, sizes),
        _CLASS_OF_BYTE[words.data[concat_ranges(words.starts, sizes)]],
    )


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    _, first_indices = np.unique(
        hashes + mix64(group_ids.astype(np.uint64)), return_index=True
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[first_indices] = False
    return is_duplicate
