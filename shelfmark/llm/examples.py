"""Text feature hashing and size-bounded sampling of training examples for classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, is_run_start
from shelfmark.llm.batches import pack, unpack, encode_utf8, with_computed_columns
from shelfmark.sources.workspace import release_staged, stage

FEATURE_BITS = 21
FEATURE_COUNT = 1 << FEATURE_BITS


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """A text-by-feature matrix in CSR layout. Text i has the distinct features `columns[bounds[i]:bounds[i + 1]]`."""

    bounds: np.ndarray
    columns: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> list[np.ndarray]:
        return [
            self.columns[start:end] for start, end in pairwise(self.bounds.tolist())
        ]

    def take(self, rows: np.ndarray) -> SparseFeatureMatrix:
        selected = [
            self.columns[start:end]
            for start, end in zip(self.bounds[rows], self.bounds[rows + 1])
        ]
        return SparseFeatureMatrix(
            lengths_to_offsets(np.diff(self.bounds)[rows]),
            np.concatenate([self.columns[:0], *selected]),
        )

    def holders(self) -> np.ndarray:
        """Return the document frequency of each feature."""
        counts = np.zeros(FEATURE_COUNT, np.int32)
        for columns in self.rows():
            counts[columns] += 1
        return counts

    def only(self, mask: np.ndarray) -> SparseFeatureMatrix:
        """Return a matrix with the same rows and only the entries selected by `mask`."""
        return SparseFeatureMatrix(
            np.searchsorted(np.flatnonzero(mask), self.bounds), self.columns[mask]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the row sums of `values`, which holds one value per stored entry."""
        sums = np.zeros(len(self))
        is_nonempty = np.diff(self.bounds) > 0
        sums[is_nonempty] = np.add.reduceat(
            values, self.bounds[:-1][is_nonempty], dtype=float
        )
        return sums


def build_feature_matrix(
    text_count: int, row_hashes: Iterable[tuple[np.ndarray, np.ndarray]]
) -> SparseFeatureMatrix:
    """Build a feature matrix by mapping 64-bit hashes, each paired with its text index, to FEATURE_COUNT buckets."""
    entries = np.concatenate(
        [
            rows << FEATURE_BITS
            | (hashes * GOLDEN_GAMMA >> 64 - FEATURE_BITS).view(np.int64)
            for rows, hashes in row_hashes
        ]
    )
    entries.sort()
    entries = entries[is_run_start(entries)]
    offsets = np.searchsorted(entries, np.arange(text_count + 1) << FEATURE_BITS)
    return SparseFeatureMatrix(offsets, (entries & FEATURE_COUNT - 1).astype(np.int32))


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    extract_features: Callable[[Sequence[bytes]], SparseFeatureMatrix],
    max_per_label: int,
    max_features: int,
) -> tuple[SparseFeatureMatrix, np.ndarray]:
    """Sample the `docs` that have a boolean `label` in `labels`, and return their features and labels.

    To bound memory, the sample has at most `max_per_label` full texts per label and at most `max_features` features
    in total. Sampling is deterministic by id and independent of partitioning. Null ids, null labels and labels
    without a matching document are dropped, and duplicate rows count once. The texts aren't shuffled.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    with_sample_key = valid_labels.withColumn("lot", F.xxhash64("doc_id", "label"))
    positives, negatives = (
        with_sample_key.filter(predicate).orderBy("lot").limit(max_per_label)
        for predicate in ("label", "NOT label")
    )

    def encode_features(texts: list[bytes]) -> list[pa.Array]:
        features = extract_features(texts)
        return [pack(features.columns, features.bounds)]

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(positives.union(negatives)), "doc_id"
    )
    with_features = with_computed_columns(
        sampled_docs, encode_utf8(), encode_features, "features binary"
    )
    sample = stage(
        with_features.groupBy("lot", "label").agg(F.max("features").alias("features"))
    )
    with_size = sample.withColumn("size", F.shiftright(F.length("features"), 2))
    sizes = with_size.select("lot", "size").toArrow().sort_by("lot")
    cutoff = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_features, "right")
    )
    if cutoff < len(sizes):
        with_size = with_size.filter(F.col("lot") < sizes["lot"][cutoff].as_py())
    examples = with_size.toArrow()
    release_staged(sample)
    order = np.argsort(examples["lot"].to_numpy())
    matrix = SparseFeatureMatrix(
        lengths_to_offsets(examples["size"].to_numpy()),
        unpack(examples["features"], np.int32),
    )
    return matrix.take(order), examples["label"].to_numpy()[order]
