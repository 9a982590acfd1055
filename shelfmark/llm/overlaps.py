"""Overlap counts and similarity links for one tile of a sparse incidence matrix multiplied by its transpose."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from shelfmark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Use dense multiplication for columns that contribute to at least 1 / DENSE_FROM of the tile's cells.
DENSE_FROM = 200
# Size limits for temporary arrays: cells per dense panel, and pairs materialized per chunk.
PANEL_CELLS = 1 << 21
PAIRS_AT_ONCE = 1 << 20

# Row and column indices of a binary matrix's nonzero entries (COO format).
Entries = tuple[np.ndarray, np.ndarray]


def compute_overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of each set in `left` with each set in `right`.

    Sets are the rows of an incidence matrix, and their elements are its columns. A column adds 1 for each pair of rows
    that contain it. Sparse columns are accumulated pair by pair; dense ones are gathered into panels and multiplied.
    """
    left_rows, right_rows = (
        lengths_to_parent_indices([len(elements) for elements in side])
        for side in (left, right)
    )
    distinct, columns = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    left_columns, right_columns = np.split(columns, [len(left_rows)])
    pair_counts = np.bincount(left_columns, minlength=len(distinct)) * np.bincount(
        right_columns, minlength=len(distinct)
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts * DENSE_FROM >= overlaps.size

    def select_entries(
        rows: np.ndarray, columns: np.ndarray, column_mask: np.ndarray
    ) -> Entries:
        """Return the entries in the selected columns, sorted by column, with the columns reindexed from 0."""
        selected = np.flatnonzero(column_mask[columns])
        selected = selected[np.argsort(columns[selected])]
        return rows[selected], (np.cumsum(column_mask) - 1)[columns[selected]]

    for accumulate, column_mask in (
        (_add_dense, is_dense),
        (_add_sparse, ~is_dense & (pair_counts > 0)),
    ):
        if column_mask.any():
            operands = select_entries(
                left_rows, left_columns, column_mask
            ), select_entries(right_rows, right_columns, column_mask)
            accumulate(overlaps, *operands)
    return overlaps


def _add_dense(overlaps: np.ndarray, left: Entries, right: Entries) -> None:
    column_count = left[1][-1] + 1
    width = min(column_count, PANEL_CELLS // max(overlaps.shape) + 1)

    def build_panel(
        rows: np.ndarray, columns: np.ndarray, height: int, start: int
    ) -> np.ndarray:
        entry_slice = slice(*np.searchsorted(columns, [start, start + width]))
        panel = np.zeros((height, width), np.float32)
        panel[rows[entry_slice], columns[entry_slice] - start] = 1
        return panel

    for start in range(0, column_count, width):
        product = (
            build_panel(*left, overlaps.shape[0], start)
            @ build_panel(*right, overlaps.shape[1], start).T
        )
        overlaps += product.astype(np.int64)


def _add_sparse(overlaps: np.ndarray, left: Entries, right: Entries) -> None:
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    right_counts = np.bincount(right_columns)
    match_counts = right_counts[left_columns]
    match_starts = lengths_to_offsets(right_counts)[left_columns]
    chunk_starts = np.searchsorted(
        lengths_to_offsets(match_counts),
        np.arange(0, match_counts.sum(), PAIRS_AT_ONCE),
    )
    for chunk in (
        slice(*bounds) for bounds in pairwise([*chunk_starts, len(match_counts)])
    ):
        matched_rows = right_rows[
            concat_ranges(match_starts[chunk], match_counts[chunk])
        ]
        flat_indices = (
            np.repeat(left_rows[chunk], match_counts[chunk]) * overlaps.shape[1]
            + matched_rows
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )


def are_similar(
    overlaps: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each pair of sets has a Jaccard similarity of at least `threshold`, in exact integer arithmetic.

    `left` and `right` are the set sizes. Sizes a and b require an overlap of threshold / (1 + threshold) * (a + b).
    """
    numerator, denominator = threshold.as_integer_ratio()
    return overlaps * (numerator + denominator) >= np.add.outer(left, right) * numerator


def label_connected_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the smallest node in its connected component, given the edges `(a[i], b[i])`."""
    labels = np.arange(count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels
