"""Vectorized word splitting and hashing for batches of text, with no per-word Python objects."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm import arrays

SPACE, LINE_FEED = b" \n"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Spaces and punctuation in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that delimit words."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span, computed over all of its bytes."""
    blocks = uint64_windows(data)
    first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = arrays.mix64(
        first_blocks + lengths.astype(np.uint64) * arrays.GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_blocks)
    block_offsets = 8 * arrays.concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[span_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    tail_blocks = arrays.mix64(
        arrays.mix64(tail_blocks) + block_offsets.astype(np.uint64)
    )
    hashes[long_spans] += arrays.segment_sums(
        tail_blocks, arrays.lengths_to_offsets(n_tail_blocks)
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes, indexed by the window's start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= arrays.GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return arrays.mix64(combined)


class Words:
    """Word spans for a batch of texts, indexed consecutively across the batch.

    ``data`` holds the UTF-8 texts, each terminated by a line feed, and ``text_bounds`` holds their
    byte offsets. Word ``i`` is ``data[starts[i]:stops[i]]``. ``counts`` holds the number of words
    per text, and ``bounds`` holds the corresponding word offsets.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_bounds = arrays.get_bytes_and_offsets(terminated)
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.stops = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.stops - self.starts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word window that fits within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text bytes and offsets, with one space after each word and a line feed per text."""
        text_ends = self.text_bounds[1:]
        data = self.data.copy()
        data[self.stops] = SPACE
        keep_mask = ~is_space(data)
        keep_mask[self.stops] = True
        lengths = arrays.segment_sums(self.stops - self.starts + 1, self.bounds) + 1
        normalized = np.insert(data, text_ends, LINE_FEED)[
            np.insert(keep_mask, text_ends, True)
        ]
        return normalized, arrays.lengths_to_offsets(lengths)


def normalized_words(texts: pa.Array) -> Words:
    """Lowercase valid UTF-8 texts and split them into words on whitespace and punctuation."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    data, offsets = arrays.get_bytes_and_offsets(lowercased)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_PUNCTUATION_TABLE), np.uint8
    )
    return Words(arrays.segments_to_binary(normalized, offsets))
