"""Word shingle sets and the corpus-wide document frequency of each shingle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import lengths_to_offsets, find_runs, mix64, is_run_start
from shelfmark.llm.batches import map_groups, pack, iter_slices, unpack
from shelfmark.llm.words import Words
from shelfmark.session import parallelism

# Target text size per task. This yields about one million shingles, and at most four million.
TEXT_BYTES_PER_BATCH = 8 << 20


class CountedSets(NamedTuple):
    """The output of `shingle_sets`, plus each shingle's log-scaled document frequency.

    `commonness` is 0 for a shingle found in only one document and increases by 4 each time its frequency doubles.
    """

    shingles: np.ndarray
    sizes: np.ndarray
    commonness: np.ndarray


def shingle_sets(
    texts: Sequence[bytes], words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set.

    ASCII letters are lowercased. A text with too few words yields a single shingle containing all of them.
    """
    words = Words([text.lower() for text in texts])
    shingles = np.zeros(len(words.rows), np.uint64)
    is_shingle = np.zeros(len(words.rows), bool)
    for n, hashes, is_complete in words.ngrams(words.hashes(), words_per_shingle):
        selector = (
            is_complete
            if n == words_per_shingle
            else words.bounds[:-1][words.counts == n]
        )
        shingles[selector], is_shingle[selector] = hashes[selector], True
    shingles = mix64(shingles[is_shingle])
    row_indices = words.rows[is_shingle]
    for start, end in pairwise(lengths_to_offsets(np.bincount(row_indices)).tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles) | is_run_start(row_indices)
    return shingles[is_first], np.bincount(row_indices[is_first], minlength=len(texts))


def map_counted_sets(
    texts: DataFrame,
    words_per_shingle: int,
    func: Callable[[pa.Table, CountedSets], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of rows with a binary `text` column, and their shingle sets with global frequencies.

    Each batch looks up each distinct shingle once, regardless of how many rows contain it, so frequent shingles do
    not cause skew. Requests are partitioned by hash range and carry another four bytes of the hash; each response
    is one byte. About one shingle in 4,000 collides with another, which overestimates its frequency, but
    consistently across rows. Rows that are identical in all columns are assigned to the same batch.
    """
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = max(
        parallelism(texts.sparkSession), math.ceil(text_bytes / TEXT_BYTES_PER_BATCH)
    )

    def compute_shingle_sets(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        results = (
            shingle_sets(batch["text"][row_slice].to_pylist(), words_per_shingle)
            for row_slice in iter_slices(batch["text"])
        )
        return tuple(map(np.concatenate, zip(*results)))

    def build_frequency_requests(batch: pa.Table) -> list:
        shingles = np.sort(compute_shingle_sets(batch)[0])
        starts, doc_counts = find_runs(shingles)
        range_ids = ((shingles[starts] >> 32) * num_partitions >> 32).astype(np.int32)
        range_starts, lengths = find_runs(range_ids)
        packed = (
            pack(column.astype(np.uint32), lengths_to_offsets(lengths))
            for column in (shingles[starts], doc_counts)
        )
        return [
            range_ids[range_starts],
            pa.repeat(batch["batch"][0], len(range_starts)),
            *packed,
        ]

    def aggregate_frequencies(requests: pa.Table) -> list:
        _, inverse_indices = np.unique(
            unpack(requests["shingles"], np.uint32), return_inverse=True
        )
        doc_counts = np.bincount(
            inverse_indices, unpack(requests["holders"], np.uint32)
        )
        log_frequencies = np.ceil(4 * np.log2(doc_counts)).astype(np.uint8)[
            inverse_indices
        ]
        lengths = pc.binary_length(requests["shingles"]).to_numpy() // 4
        return [
            requests["range"],
            requests["batch"],
            pack(log_frequencies, lengths_to_offsets(lengths)),
        ]

    def process_batch(batch: pa.Table, responses: pa.Table) -> Sequence:
        shingles, sizes = compute_shingle_sets(batch)
        log_frequencies = unpack(responses.sort_by("range")["commonness"], np.uint8)
        return func(
            batch,
            CountedSets(
                shingles,
                sizes,
                log_frequencies[np.unique(shingles, return_inverse=True)[1]],
            ),
        )

    # Both passes over the batches reuse the same shuffle output.
    batches = texts.withColumn(
        "batch", F.pmod(F.hash(*texts.columns), F.lit(num_partitions))
    )
    requests = map_groups(
        [batches],
        "batch",
        num_partitions,
        build_frequency_requests,
        "range int, batch int, shingles binary, holders binary",
    )
    responses = map_groups(
        [requests],
        "range",
        num_partitions,
        aggregate_frequencies,
        "range int, batch int, commonness binary",
    )
    return map_groups(
        [batches, responses], "batch", num_partitions, process_batch, schema
    )
