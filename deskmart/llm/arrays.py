"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 2**16 - 1

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts(NamedTuple):
    """Word spans and hashes for a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize the UTF-8 bytes of non-null texts on whitespace, and hash each word after ASCII lowercasing."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" " + b" ".join(encoded) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    offsets = np.searchsorted(
        starts, sizes_to_offsets(np.array([len(text) + 1 for text in encoded]))
    )
    return TokenizedTexts(
        data, starts, ends, _hash_spans(joined.lower(), starts, ends), offsets
    )


def ngram_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Combine word hashes into one hash per n-gram, given each n-gram's start index and size."""
    combined = np.zeros(len(starts), np.uint64)
    for position in range(sizes.max(initial=0)):
        extended = combined * _GOLDEN_RATIO + hashes.take(
            starts + position, mode="clip"
        )
        combined = np.where(position < sizes, extended, combined)
    return mix64(combined)


def _hash_spans(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunks, each mixed with its distance from the end of the span."""
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    offsets = sizes_to_offsets((ends - starts + 7) >> 3)
    span_ids = owners(offsets)
    chunk_starts = (starts - 8 * offsets[:-1])[span_ids] + 8 * np.arange(len(span_ids))
    remaining = ends[span_ids] - chunk_starts
    chunks = uint64_windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64) * _GOLDEN_RATIO), offsets[:-1]
    )
