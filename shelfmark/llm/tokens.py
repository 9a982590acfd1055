"""The column format for token ids, and a caching wrapper for the `tokenizers` library.

Ids are stored in binary columns as little-endian unsigned 32-bit integers. Trainers memory-map this layout, and
Spark can slice, concatenate and hash it without decoding individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfmark.sources.locations import resolve_location

TOKEN_ID_DTYPE = np.dtype("<u4")

# A cached word takes about 150 bytes. Longer words rarely repeat and would exceed that budget.
MAX_REMEMBERED_WORDS = 800_000
MAX_CACHED_LENGTH = 48

_PUNCTUATION = ".,;:!?"
# Latin-1 letters only: some others, such as İ, normalise to a trailing accent that merges with the punctuation.
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"
_PROBE_TEXT = "It's 12 o'clock,  said\tZyxwvu: the Straße's\nCAFÉ? No, Café! (Twice) ... 東京; OK. Unquestionably.."


def read_vocabulary(spark: SparkSession, path: str | os.PathLike) -> bytes:
    """Read a vocabulary file from any file system accessible to the session."""
    return resolve_location(spark, path).read_bytes()


class CachingTokenizer:
    """Encodes text with a tokenizer loaded from JSON, without adding special tokens.

    If the tokenizer ignores whitespace and case and splits letters from punctuation, words and punctuation marks
    can be encoded independently, so each distinct one is tokenized once and cached. A probe text is used to detect
    this. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._goes_by_words = self._by_words([_PROBE_TEXT]) == self._tokenize(
            [_PROBE_TEXT]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each text. Invalid UTF-8 is replaced with U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts]
        return (
            self._by_words(decoded) if self._goes_by_words else self._tokenize(decoded)
        )

    def _by_words(self, texts: list[str]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        stem_ids, punctuation_ids = map(
            self._of_each, _split_trailing_punctuation(dict_encoded.dictionary)
        )
        ids = pc.binary_join_element_wise(stem_ids, punctuation_ids, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _of_each(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, unique_words))
        if len(self._known) >= MAX_REMEMBERED_WORDS:
            self._known = {
                word: cached_ids
                for word, cached_ids in zip(unique_words, ids)
                if cached_ids is not None
            }
        for index in [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]:
            ids[index] = self._of_new_word(unique_words[index])
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _of_new_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            # Fast path: no normalisation or pre-tokenization is needed, and those dominate the tokenizer's cost.
            ids = _pack_token_ids([token.id for token in self._model.tokenize(word)])
        else:
            [ids] = self._tokenize([word])
        if len(word) <= MAX_CACHED_LENGTH:
            self._known[word] = ids
        return ids

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        return [
            _pack_token_ids(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain words such as 'Then,' into 'then' and ','. Return other words unchanged, with an empty suffix."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.if_else(
        pc.and_(is_plain, pc.not_equal(stems, words)),
        pc.utf8_slice_codeunits(words, -1),
        "",
    )
    return pc.if_else(is_plain, pc.ascii_lower(stems), words), punctuation


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()
