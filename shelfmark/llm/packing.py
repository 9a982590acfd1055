"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let N(h) be the number of partially
filled windows with h tokens. Each document is placed to minimise the sum of N(h)^2. This keeps windows open at many
different fill levels, making it increasingly likely that a document fills one exactly.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import (
    map_batches,
    cache_per_worker,
    iter_slices,
    encode_utf8,
)
from shelfmark.llm.tokens import TOKEN_ID_DTYPE, CachingTokenizer, read_vocabulary

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Open windows buffer their token ids, so flush them all above this many tokens. This bounds memory when document
# lengths never add up to a full window, e.g. with many duplicates.
MAX_OPEN_TOKENS = 1 << 23
PIECES_PER_BATCH = 1_000

_NO_WINDOW = 1 << 40


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class OpenWindowIndex:
    """Partially filled windows, indexed by fill level (token count)."""

    def __init__(self, window: int):
        self.window = window
        self.tokens = 0
        self._windows: list[list[list[Piece]]] = [[] for _ in range(window)]
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows are excluded.
        self._leaving = np.array([0] + [_NO_WINDOW] * window)
        self._arriving = np.array([1] * window + [0])

    def best_level(self, length: int) -> int:
        """Return the fill level of the best window for a piece, or 0 for a new window. Ties go to the highest level."""
        deltas = self._leaving[: self.window - length + 1] + self._arriving[length:]
        return self.window - length - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(piece.length)
        pieces = [*self._take(level), piece] if level else [piece]
        if level + piece.length == self.window:
            return pieces
        self._put(level + piece.length, pieces)
        return None

    def take_all(self) -> list[list[Piece]]:
        """Remove and return all windows in ascending order of fill level."""
        return [
            self._take(level)
            for level, windows in enumerate(self._windows)
            for _ in range(len(windows))
        ]

    def _take(self, level: int) -> list[Piece]:
        pieces = self._windows[level].pop()
        self.tokens -= level
        self._recount(level)
        return pieces

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self._windows[level].append(pieces)
        self.tokens += level
        self._recount(level)

    def _recount(self, level: int) -> None:
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._arriving[level] = 1 + 2 * count


def pack_stream(
    documents: Iterable[Piece], window: int, fill_gaps_from: int | None
) -> Iterator[list[Piece]]:
    """Yield windows as they fill. Long documents are split into full windows, and the remainder is packed normally."""
    open_windows = OpenWindowIndex(window)
    for document in documents:
        for start in range(0, document.length, window):
            if full_window := open_windows.place(document.part(start, start + window)):
                yield full_window
        if open_windows.tokens > MAX_OPEN_TOKENS:
            yield from _flush_windows(
                open_windows.take_all(), window, fill_gaps_from or window
            )
    yield from _flush_windows(open_windows.take_all(), window, fill_gaps_from or window)


def _flush_windows(
    sorted_windows: list[list[Piece]], window: int, fill_gaps_from: int
) -> Iterator[list[Piece]]:
    """Yield the remaining windows, splitting the emptiest to fill large gaps in the others.

    `sorted_windows` must be in ascending order of fill level.
    """
    pending = deque(sorted_windows)
    while pending:
        pieces = pending.pop()
        gap = window - sum(piece.length for piece in pieces)
        while pending and gap >= fill_gaps_from:
            filler = pending[0].pop()
            pieces.append(filler.part(0, gap))
            if filler.length > gap:
                pending[0].append(filler.part(gap, filler.length))
            if not pending[0]:
                pending.popleft()
            gap -= pieces[-1].length
        yield pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    window: int,
    end_id: int,
    fill_gaps_from: int | None = 64,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the tokens into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`; `start` and `length` within the document's `doc_tokens` tokens; `sequence_id`
    and `offset` within that sequence; and the binary-encoded `ids`. Pieces in a sequence are contiguous, and every
    token belongs to exactly one piece.

    Each partition is packed independently in `doc_id` order, so there is no shuffle and task retries are
    deterministic. Repartition first to mix documents more widely. At the end of a partition, the emptiest windows
    are split to fill gaps of at least `fill_gaps_from` tokens. If None, only documents longer than `window` are split.

    Null or empty text produces only `end_id`. Rows with a null or duplicate `doc_id` are packed normally.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(
        spark, CachingTokenizer, read_vocabulary(spark, tokenizer_path)
    )
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        base_sequence_id = 0

        def tokenize_documents() -> Iterator[Piece]:
            nonlocal base_sequence_id
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"], 4 << 20)
            ):
                base_sequence_id = chunk["partition"][0].as_py() << 32
                for doc_id, ids in zip(
                    chunk["doc_id"].to_pylist(),
                    get_tokenizer().encode(chunk["text"].to_pylist()),
                ):
                    yield Piece(
                        doc_id,
                        len(ids) // TOKEN_ID_DTYPE.itemsize + 1,
                        0,
                        ids + end_bytes,
                    )

        def iter_piece_rows() -> Iterator[tuple]:
            for index, pieces in enumerate(
                pack_stream(tokenize_documents(), window, fill_gaps_from)
            ):
                sequence_id, offset = base_sequence_id + index, 0
                for piece in pieces:
                    yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
                    offset += piece.length

        rows = iter_piece_rows()
        while batch := list(islice(rows, PIECES_PER_BATCH)):
            yield list(zip(*batch))

    sorted_docs = docs.select(
        "doc_id", encode_utf8().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_docs.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens` before padding, piece start `offsets`, and `ids`.

    Sequences are padded to `window` with `pad_id`, except those whose length is a power of two, which can be
    batched without padding. Grouping by sequence bounds each group to at most `window` pieces.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )
