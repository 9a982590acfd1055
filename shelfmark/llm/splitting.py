"""Pre-tokenization: split text into the pieces that a byte-level tokenizer encodes independently.

Which characters a pattern treats as letters or digits depends on the regex engine's Unicode version. Token ids are
defined by tiktoken's engine, which is older than the `regex` module and treats newer characters as symbols.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import cache

import regex
import tiktoken

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_UNASSIGNED_SENTINEL = chr(sys.maxunicode)


@cache
def later_additions() -> str:
    """Return the letters and digits that tiktoken doesn't recognise. Relies on tiktoken dropping unmatched text."""
    regex_chars = "".join(
        regex.findall(_LETTER_OR_DIGIT, "".join(map(chr, range(sys.maxunicode))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars).difference(
                probe.decode(probe.encode_ordinary(regex_chars))
            )
        )
    )


def build_splitter(pattern: str, unassigned: str) -> Callable[[str], list[str]]:
    """Build a function that finds all `pattern` matches, treating `unassigned` characters as undefined in Unicode."""
    compiled = regex.compile(pattern)
    translation_table = dict.fromkeys(map(ord, unassigned), _UNASSIGNED_SENTINEL)
    find_unassigned_candidates = re.compile(
        f"[{min(unassigned, default=_UNASSIGNED_SENTINEL)}-{_UNASSIGNED_SENTINEL}]"
    ).findall

    def split(text: str) -> list[str]:
        if text.isascii() or translation_table.keys().isdisjoint(
            map(ord, find_unassigned_candidates(text))
        ):
            return compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(text.translate(translation_table))
        ]

    return split
