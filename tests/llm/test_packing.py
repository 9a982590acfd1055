"""Tests that sequence packing emits every token exactly once and follows the sum-of-squares bin packing heuristic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmark.llm import packing, queries, tokens
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import (
    to_row_multiset,
    fail_first_task_attempt,
    read_input_rows,
    explain_plan,
    to_records,
)


@pytest.fixture(scope="module")
def tokenizer_path(vocabularies):
    return vocabularies / queries.TOKENIZER_FILE


def reference_token_ids(
    path, texts: list[str | None], suffix_ids: list[int]
) -> list[bytes]:
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array(encoding.ids + suffix_ids, "<u4").tobytes() for encoding in encodings
    ]


def document(length: int, doc_id: int = 0) -> packing.Piece:
    return packing.Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())


def get_contiguous_lengths(
    pieces: list[dict], group_key: str, offset_key: str
) -> dict[int, int]:
    """Return the length of each document or sequence, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert (
            piece[offset_key] == end_offsets[piece[group_key]] and piece["length"] > 0
        )
        end_offsets[piece[group_key]] += piece["length"]
    return end_offsets


def test_document_placement_minimises_sum_of_squares():
    rng, window_size = random.Random(0), 20
    open_windows, level_counts = packing.OpenWindowIndex(window_size), Counter()
    for length in rng.choices(range(1, window_size + 1), k=2_000):
        candidates = {
            level: level_counts
            - Counter([level])
            + Counter([level + length] * (level + length < window_size))
            for level in (0, *level_counts)
            if level + length <= window_size
        }
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in candidates[level].values()),
                -level,
            ),
        )
        assert open_windows.best_level(length) == best_level
        assert bool(open_windows.place(document(length))) == (
            best_level + length == window_size
        )
        level_counts = candidates[best_level]


def test_splits_only_oversized_documents_without_gap_filling():
    lengths = random.Random(1).choices(range(1, 150), k=3_000)
    windows = list(packing.pack_stream(map(document, lengths), 100, None))
    assert sum(map(len, windows)) == sum(-(-length // 100) for length in lengths)
    assert sum(lengths) / (100 * len(windows)) > 0.98


def test_partial_windows_are_flushed_at_token_limit_and_packed_tightly(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 6_000)
    equal_length_docs = (document(60, n) for n in range(1_000))
    stream = packing.pack_stream(equal_length_docs, 100, 5)
    windows = [next(stream)]
    assert next(equal_length_docs).doc_id == 101
    windows += stream
    assert sum(piece.length for pieces in windows for piece in pieces) == 999 * 60
    assert len(windows) <= 610


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_preserves_token_ids(vocabularies, monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(2)
    tokenizer = tokens.CachingTokenizer((vocabularies / name).read_bytes())
    for texts in (
        EDGE_CASE_TEXTS,
        [""],
        [prose(rng, 300), prose(rng, 5)],
        [prose(rng, 300)],
        EDGE_CASE_TEXTS,
    ):
        encoded = tokenizer.encode([(text or "").encode() for text in texts])
        assert encoded == reference_token_ids(vocabularies / name, texts, [])


def test_case_and_punctuation_normalisation_preserves_token_ids(tokenizer_path):
    fragments = [
        *"aJİÉßΣ語7'.,!?- \n",
        "\u030c",
        "\u0958",
        "\u00a0",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(20_000)
    ]
    encoded = tokens.CachingTokenizer(tokenizer_path.read_bytes()).encode(
        [text.encode() for text in texts]
    )
    assert encoded == reference_token_ids(tokenizer_path, texts, [])


def test_pieces_reconstruct_edge_case_documents_and_padded_sequences(
    spark, tokenizer_path
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, rng.randint(1, 60)) for _ in range(200)),
        "one",
        "one",
    ]
    docs = create_documents_df(spark, enumerate(texts)).withColumns(
        {"partition": F.lit("x"), "length": F.lit("y")}
    )
    packed_df = packing.pack_documents(
        docs, tokenizer_path, window=96, end_id=1, fill_gaps_from=8
    )
    pieces = to_records(packed_df)
    reconstructed_docs = defaultdict(bytes)
    sequences = defaultdict(bytes)
    assert max(get_contiguous_lengths(pieces, "sequence_id", "offset").values()) == 96
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        reconstructed_docs[piece["doc_id"]] += piece["ids"]
    assert reconstructed_docs == dict(
        enumerate(reference_token_ids(tokenizer_path, texts, [1]))
    )

    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]] += piece["ids"]
    for row in to_records(packing.assemble_sequences(packed_df, 96, pad_id=258)):
        padding = 0 if row["n_tokens"].bit_count() == 1 else 96 - row["n_tokens"]
        assert (
            row["ids"]
            == sequences.pop(row["sequence_id"]) + b"\x02\x01\x00\x00" * padding
        )
    assert not sequences


def test_sequences_with_power_of_two_length_are_not_padded(frame):
    pieces_df = frame(
        "sequence_id long, offset long, length long, ids binary",
        (0, 0, 2, b"a" * 8),
        (1, 0, 3, b"a" * 12),
    )
    assert sorted(
        len(row["ids"]) // 4
        for row in to_records(packing.assemble_sequences(pieces_df, 6, 0))
    ) == [2, 6]


def test_handles_duplicate_rows_null_ids_empty_input_and_task_retries(
    spark, tokenizer_path
):
    docs = create_documents_df(
        spark,
        [
            (1, "one"),
            (1, "one"),
            (None, None),
            *((n, "word " * n) for n in range(2, 40)),
        ],
    )
    packed_df = packing.pack_documents(docs, tokenizer_path, 16, 1, None)
    assert sorted(
        piece["length"]
        for piece in to_records(packed_df)
        if piece["doc_id"] in (1, None)
    ) == [1, 2, 2]
    assert to_row_multiset(fail_first_task_attempt(packed_df)) == to_row_multiset(
        packed_df
    )
    assert packing.pack_documents(docs.limit(0), tokenizer_path, 16, 1).collect() == []


def test_sample_corpus_is_packed_losslessly_and_tightly_without_shuffle(
    spark, sample, tokenizer_path
):
    rows = read_input_rows(sample, "documents")
    tokens_by_doc_id = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(tokenizer_path, [row["text"] for row in rows], [1]),
        )
    )
    report_df = queries.packed_pieces(spark, sample)
    pieces = to_records(report_df)
    assert "Exchange" not in explain_plan(report_df)
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(encoded) // 4 for doc_id, encoded in tokens_by_doc_id.items()
    }
    for piece in pieces:
        token_bytes = tokens_by_doc_id[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_bytes) // 4
        assert piece["ids_crc32"] == zlib.crc32(
            token_bytes[4 * piece["start"] : 4 * (piece["start"] + piece["length"])]
        )
    sequence_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert (
        max(sequence_lengths) == 2048
        and sum(sequence_lengths) / (2048 * len(sequence_lengths)) > 0.99
    )
