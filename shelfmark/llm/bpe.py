"""Linear-time byte-level BPE using greedy longest match with backtracking.

Two tokens are compatible if BPE-encoding their concatenated bytes yields the same two tokens. A token sequence is the
BPE encoding of its bytes if and only if every adjacent pair is compatible (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). Instead of replaying merges, the encoder picks the longest token compatible with the
previous one and backtracks when there is none. It never advances to the same position twice.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges
from shelfmark.llm.batches import cache_per_worker, encode_utf8, with_computed_columns
from shelfmark.llm.splitting import SPLIT_PATTERN, later_additions, build_splitter
from shelfmark.llm.tokens import (
    MAX_CACHED_LENGTH,
    MAX_REMEMBERED_WORDS,
    TOKEN_ID_DTYPE,
    read_vocabulary,
)

MAX_CACHED_PAIRS = 200_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file, where each line contains a base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE encoder and decoder backed by a rank table. A token's id is its rank, and lower ranks are merged first.

    Tokens are stored as Latin-1 strings (one character per byte) because the Aho-Corasick automaton only accepts
    strings. Characters in `unassigned` are treated as symbols when matching `pattern`.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned: str = "",
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._split = build_splitter(pattern, unassigned)
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        token_strings = [""] * (max(ranks.values()) + 1)
        self._automaton = ahocorasick.Automaton()
        for token_str, token in self._ids.items():
            token_strings[token] = token_str
            self._automaton.add_word(token_str, token)
        self._automaton.make_automaton()
        self._lengths = [len(token_str) for token_str in token_strings]
        self._bytes = np.frombuffer("".join(token_strings).encode("latin-1"), np.uint8)
        self._byte_bounds = lengths_to_offsets(self._lengths)

        self._next_shorter: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for token, token_str in enumerate(token_strings):
            if len(token_str) > 1:
                self._learn_merge(token, token_str)
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self.are_compatible)
        self._pieces = _PieceCache(self._encode_piece)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, TOKEN_ID_DTYPE).astype(np.int64)
        starts, ends = (
            self._byte_bounds.take(indices, mode="clip")
            for indices in (tokens, tokens + 1)
        )
        if (starts == ends).any():
            raise ValueError(f"the vocabulary has no token {tokens[starts == ends][0]}")
        return self._bytes[concat_ranges(starts, ends - starts)].tobytes()

    def are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both sides' merges in reverse order."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _learn_merge(self, token: int, token_str: str) -> None:
        """Find and record the pair that merges into `token`. All lower-ranked merges must already be known."""
        split_points = [
            split
            for split in range(len(token_str) - 1, 0, -1)
            if token_str[:split] in self._ids
        ]
        self._next_shorter[token] = self._ids[token_str[: split_points[0]]]
        for split in split_points:
            pair = self._ids[token_str[:split]], self._ids.get(token_str[split:], token)
            if all(
                part in self._halves or self._lengths[part] == 1 for part in pair
            ) and self.are_compatible(*pair):
                self._halves[token], self._merges[pair] = pair, token
                return
        raise ValueError(f"token {token} isn't the merge of two earlier tokens")

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        lengths = self._lengths
        compatible = self._compatible
        next_shorter = self._next_shorter.get
        # Matches are ordered by end index, so the last match for each start position is the longest.
        longest_match: list[int | None] = [None] * (len(data) + 1)
        for end_index, token in self._automaton.iter(data):
            longest_match[end_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        failed_positions: set[int] = set()
        position, token = 0, longest_match[0]
        while position < len(data):
            if token is None:
                failed_positions.add(position)
                token = tokens.pop()
                position -= lengths[token]
            elif (
                position + lengths[token] in failed_positions
                or tokens
                and not compatible(tokens[-1], token)
            ):
                token = next_shorter(token)
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
        return np.array(tokens, TOKEN_ID_DTYPE).tobytes()


class _PieceCache(dict):
    """Token id cache for recent pieces. A plain dict is twice as fast as `lru_cache` on hits, with half the memory."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        super().__init__()
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode_piece(piece)
        if len(self) >= MAX_REMEMBERED_WORDS:
            self.clear()
        if len(piece) <= MAX_CACHED_LENGTH:
            self[piece] = ids
        return ids


def encode(
    docs: DataFrame,
    ranks_path: str | os.PathLike,
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
) -> DataFrame:
    """Add an `ids` column with the full text's token ids as packed 32-bit integers. Requires no shuffle.

    If `and_decode` is set, also add the `decoded` column (see `decode`), avoiding a second round trip to Python. Null
    or empty text yields no ids, invalid UTF-8 is replaced with U+FFFD, and special tokens are encoded as ordinary
    text. Letters and digits are classified according to the Unicode version of the installed tiktoken.
    """
    get_codec = _broadcast_codec(docs, ranks_path, pattern)

    def encode_batch(texts: list[bytes]) -> list[list[bytes]]:
        ids = [get_codec().encode(text.decode(errors="replace")) for text in texts]
        return [ids, list(map(get_codec().decode, ids))] if and_decode else [ids]

    return with_computed_columns(
        docs,
        encode_utf8(),
        encode_batch,
        "ids binary, decoded binary" if and_decode else "ids binary",
    )


def decode(rows: DataFrame, ranks_path: str | os.PathLike) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Null yields empty bytes; out-of-vocabulary ids raise an error."""
    get_codec = _broadcast_codec(rows, ranks_path, SPLIT_PATTERN)
    ids = F.coalesce("ids", F.lit(b""))
    return with_computed_columns(
        rows,
        ids,
        lambda packed: [list(map(get_codec().decode, packed))],
        "decoded binary",
    )


def _broadcast_codec(
    rows: DataFrame, ranks_path: str | os.PathLike, pattern: str
) -> Callable[[], BytePairCodec]:
    ranks = parse_ranks(read_vocabulary(rows.sparkSession, ranks_path))
    codec_args = ranks, pattern, later_additions()
    return cache_per_worker(
        rows.sparkSession, lambda args: BytePairCodec(*args), codec_args
    )
