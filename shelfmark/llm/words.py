"""Vectorised word splitting for batches of texts, using offsets and 64-bit hashes instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from shelfmark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


class Words:
    """The words in a batch of UTF-8 texts, split on ASCII whitespace.

    `data` holds the texts delimited and padded by line feeds, with text i starting at `text_starts[i]`. Word j is
    `data[starts[j]:ends[j]]` and belongs to text `rows[j]`. Text i has `counts[i]` words, starting at `bounds[i]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(
            b"\n".join([b"", *texts, b"\n" * _CHUNK_BYTES]), np.uint8
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.is_space = (self.data == ord(" ")) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        word_boundaries = np.flatnonzero(self.is_space[1:] != self.is_space[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.rows = lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty span `data[start:end]` in 8-byte chunks. The hash depends only on the span's bytes."""
        lengths = ends - starts
        chunk_counts = (lengths + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        chunk_offsets = lengths_to_offsets(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(starts), chunk_counts)
        sliding_windows = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        chunks = sliding_windows[
            np.repeat(starts, chunk_counts) + chunk_indices * _CHUNK_BYTES
        ]
        chunks[chunk_offsets[1:] - 1] &= _LOW_BYTE_MASKS[
            lengths - (chunk_counts - 1) * _CHUNK_BYTES
        ]
        prefix_sums = np.cumsum(
            mix64(chunks + (chunk_indices + 1).view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(
            np.diff(prefix_sums[chunk_offsets[1:] - 1], prepend=np.uint64(0))
            + lengths.view(np.uint64)
        )

    def ngrams(
        self, tokens: np.ndarray, max_n: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compute rolling n-gram hashes over one 64-bit token per word, for each n from 1 to `max_n`.

        Yields n, the hash of the n-gram starting at each word, and a mask of the n-grams that fit within one text.
        """
        remaining_words = self.bounds[1:][self.rows] - np.arange(len(tokens))
        hashes = np.zeros_like(tokens)
        for n in range(1, max_n + 1):
            hashes = hashes * GOLDEN_GAMMA
            shifted_tokens = tokens[n - 1 :]
            hashes[: len(shifted_tokens)] += shifted_tokens
            yield n, hashes, remaining_words >= n

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[self.bounds])
