"""Tests that repetition counts match a pure-Python reference implementation based on word tuples."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.llm import queries, repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import read_input_rows, explain_plan, to_records


def reference_repetition_counts(
    text: str | None, ngram_sizes=range(5, 11)
) -> dict[str, int]:
    words = split_words(text)
    lines = (text or "").split("\n")
    first_occurrence = {line: index for index, line in reversed(list(enumerate(lines)))}
    dup_lines = [
        line
        for index, line in enumerate(lines)
        if split_words(line) and first_occurrence[line] < index
    ]

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        ngram_counts = Counter(ngrams if include_first else ())
        positions = set()
        for start, ngram in enumerate(ngrams):
            ngram_counts[ngram] += not include_first
            positions.update(range(start, start + n) if ngram_counts[ngram] > 1 else ())
        return positions

    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(find_repeated_positions(5, True)),
        "dup_line_chars": sum(
            len(word) for line in dup_lines for word in split_words(line)
        ),
    } | {
        f"dup_{n}gram_chars": sum(
            len(words[position]) for position in find_repeated_positions(n, False)
        )
        for n in ngram_sizes
    }


TEXT_FRAGMENTS = st.sampled_from(
    [
        "a ",
        "a ",
        "a ",
        "bé ",
        "a\n",
        "\n",
        "\r\n",
        " ",
        "#| ",
        "a a a a a\n",
        "long-word-of-🙂🙂 ",
    ]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=4
    )
)
def test_counts_match_reference_for_generated_texts(texts):
    counts = repetition.count_repeats([text.encode() for text in texts], (2, 3, 7))
    for index, text in enumerate(texts):
        assert {
            name: values[index] for name, values in counts.items()
        } == reference_repetition_counts(text, (2, 3, 7))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(random.Random(0), 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text + "\n" + long_text[:9_000]),
        (3, "a b c d e f"),
        (3, "a b c d e f"),
    ]
    docs = create_documents_df(spark, rows, 1).withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit("many"), "other": F.lit(1)}
    )
    output_rows = to_records(repetition.apply_repetition_rules(docs))
    assert len(output_rows) == len(rows)
    for row in output_rows:
        assert (
            row.items()
            >= (reference_repetition_counts(row["text"]) | {"other": 1}).items()
        )
        assert row["kept"] == (not row["base_failed"]) == (row["n_words"] >= 10)
    assert repetition.apply_repetition_rules(docs.limit(0)).collect() == []


def test_each_rule_enforces_its_threshold(spark):
    def make_words(start: int, end: int) -> str:
        return " ".join(f"w{number:03}" for number in range(start, end))

    texts_by_rule = {
        None: [make_words(0, 10), make_words(0, 90) + " " + make_words(0, 10)],
        "n_words": [make_words(0, 9)],
        "n_repeat_words": [make_words(0, 89) + " " + make_words(0, 10)],
        "dup_line_chars": [
            "\n".join(f"{make_words(n, n + 2)}\nmenu" for n in range(0, 20, 2))
        ],
        "dup_5gram_chars": [
            f"{'x' * 80} a b c d {make_words(0, 60)} {'x' * 80} a b c d"
        ],
    }
    rule_by_text = {
        text: rule for rule, examples in texts_by_rule.items() for text in examples
    }
    for row in to_records(
        repetition.apply_repetition_rules(
            create_documents_df(spark, enumerate(rule_by_text))
        )
    ):
        rule = rule_by_text[row["text"]]
        assert (row["failed_rule"], row["kept"]) == (rule, rule is None)
        assert row["base_failed"] == (rule in ("n_words", "n_repeat_words"))


def test_sample_corpus_matches_reference_without_shuffle(spark, sample):
    report_df = queries.repetition_report(spark, sample)
    assert "Exchange" not in explain_plan(report_df)
    output_by_id = index_by_doc_id(report_df)
    for row in read_input_rows(sample, "documents"):
        assert (
            output_by_id[row["doc_id"]].items()
            >= reference_repetition_counts(row["text"]).items()
        )
    high_quality_rows = [
        output_by_id[row["doc_id"]]
        for row in read_input_rows(sample, "labels")
        if row["quality"] == 1
    ]
    assert sum(row["kept"] for row in high_quality_rows) >= 0.97 * sum(
        not row["base_failed"] for row in high_quality_rows
    )
