"""Sets of word shingles as sorted arrays of 64-bit hashes, and their bitmap signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from deskmart.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    owners,
    concat_ranges,
    split_words,
    ngram_hashes,
)

_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts.

    A text with fewer than `width` words yields one shingle of all its words, or none if it has no words.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    shingles = ngram_hashes(
        words.hashes, concat_ranges(words.bounds[:-1], shingle_counts), widths
    )
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_offsets(shingles, owners(offsets))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a signature in which each shingle flips one bit. Its width is a power of two that grows with the set."""
    num_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def stack_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Stack signatures as rows of 64-bit words, XOR-folding wider ones to the narrowest width."""
    width = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width))
            for bits in bitmaps
        ]
    )


def overlap_upper_bounds(
    bits: np.ndarray, size: int, other_bits: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of shingles one set shares with each of the others.

    Two signatures differ in a bit only if it is flipped by a shingle in the sets' symmetric difference.
    """
    hamming_distances = np.bitwise_count(other_bits ^ bits).sum(axis=1, dtype=np.int64)
    return np.minimum(
        (size + other_sizes - hamming_distances) // 2, np.minimum(size, other_sizes)
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
