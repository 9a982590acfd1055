"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines.

The rules and their default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import first_matching_rule
from shelfmark.llm.arrays import mix64, is_run_start
from shelfmark.llm.batches import encode_utf8, with_computed_columns
from shelfmark.llm.words import Words

# Maximum fraction of a text's word characters allowed in duplicate n-grams, keyed by n.
MAX_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVERAGE = 0.20

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


def measure_repetition(
    docs: DataFrame, ngram_sizes: Sequence[int] = tuple(MAX_NGRAM_COVERAGE)
) -> DataFrame:
    """Add repetition counts over the full text, splitting words on ASCII whitespace. Requires no shuffle.

    - `n_words`, `word_chars`, `n_symbols`: words, code points in words, and characters in SYMBOLS
    - `n_dup_lines`, `dup_line_chars`: non-blank lines that duplicate an earlier line, and their word characters
    - `n_repeat_words`: words in any 5-gram that occurs more than once, including its first occurrence
    - `dup_Ngram_chars` for each N in `ngram_sizes`: word characters in N-grams that duplicate an earlier one

    Words in overlapping repeats count once. All counts are 0 for null or blank text. Duplicate rows are measured
    independently.
    """
    count_cols = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in ngram_sizes)]

    def compute_counts(texts: list[bytes]) -> list[np.ndarray]:
        counts = count_repeats(texts, ngram_sizes)
        return [counts[name] for name in count_cols]

    return with_computed_columns(
        docs,
        encode_utf8(),
        compute_counts,
        ", ".join(f"{name} long" for name in count_cols),
    )


def apply_repetition_rules(
    docs: DataFrame,
    max_ngram_coverage: Mapping[int, float] = MAX_NGRAM_COVERAGE,
    max_line_coverage: float = MAX_LINE_COVERAGE,
) -> DataFrame:
    """Add the `measure_repetition` counts, a `kept` flag, and the first failing rule as `failed_rule`.

    `base_failed` flags texts with fewer than ten words (including nulls) or over 20% of their words in repeated
    5-grams. Other texts are kept unless a coverage ratio strictly exceeds its threshold.
    """
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    limits = {"dup_line_chars": max_line_coverage} | {
        f"dup_{n}gram_chars": x for n, x in max_ngram_coverage.items()
    }
    rules = {"n_words": too_short, "n_repeat_words": too_repetitive}
    rules |= {
        name: F.try_divide(name, "word_chars") > limit for name, limit in limits.items()
    }
    failed_rule = first_matching_rule(rules)
    return measure_repetition(docs, list(max_ngram_coverage)).withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "kept": failed_rule.isNull(),
            "failed_rule": failed_rule,
        }
    )


def count_repeats(
    texts: Sequence[bytes], ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the `measure_repetition` counts for a batch of texts, keyed by column name."""
    words = Words(texts)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    continuation_counts = np.bincount(
        np.searchsorted(words.ends, continuation_bytes, "right"),
        minlength=len(words.ends),
    )
    char_counts = words.ends - words.starts - continuation_counts
    starts_dup_line, in_dup_line = _flag_duplicate_lines(words)
    counts = {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(char_counts),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": words.sum_per_text(starts_dup_line),
        "dup_line_chars": words.sum_per_text(char_counts * in_dup_line),
    }
    # An n-gram can only repeat if its prefix does, so only check positions that repeated at the previous size.
    positions = np.arange(len(char_counts))
    for n, hashes, is_valid in words.ngrams(
        _scope_hashes_by_text(words.hashes(), words.rows),
        max([REPEAT_WINDOW, *ngram_sizes]),
    ):
        if n != REPEAT_WINDOW and n not in ngram_sizes:
            continue
        positions = positions[is_valid[positions]]
        is_repeated, seen_before = _flag_repeats(hashes[positions])
        if n in ngram_sizes:
            counts[f"dup_{n}gram_chars"] = words.sum_per_text(
                char_counts
                * _ngram_coverage_mask(positions[seen_before], n, len(char_counts))
            )
        positions = positions[is_repeated]
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = words.sum_per_text(
                _ngram_coverage_mask(positions, n, len(char_counts))
            )
    return counts


def _flag_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first word, and for all words, of each line that duplicates an earlier line."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    next_newline = np.searchsorted(newlines, words.starts)
    starts_line = is_run_start(next_newline)
    line_indices = next_newline[starts_line]
    hashes = words.span_hashes(newlines[line_indices - 1] + 1, newlines[line_indices])
    _, seen_before = _flag_repeats(
        _scope_hashes_by_text(hashes, words.rows[starts_line])
    )
    in_dup_line = seen_before[np.cumsum(starts_line) - 1]
    return starts_line & in_dup_line, in_dup_line


def _scope_hashes_by_text(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Salt each hash with its row index so that equal values only match within the same text."""
    return mix64(hashes + row_indices.view(np.uint64))


def _flag_repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of repeated hashes, and only the occurrences after the first."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(is_run_start(hashes[order]))
    run_lengths = np.diff(run_starts, append=len(hashes))
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    seen_before = is_repeated.copy()
    seen_before[np.minimum.reduceat(order, run_starts)] = False
    return is_repeated, seen_before


def _ngram_coverage_mask(starts: np.ndarray, n: int, word_count: int) -> np.ndarray:
    """Return a mask of the words covered by the n-grams beginning at `starts`."""
    covered = np.zeros(word_count, bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered
