"""Tests that the Jaccard similarity join finds the same links as a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import jaccard, overlaps, queries
from shelfmark.llm.batches import encode_utf8
from shelfmark.llm.jaccard import drop_near_duplicates, jaccard_join
from shelfmark.llm.shingles import map_counted_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    prose,
    split_words,
)
from tests.support import (
    to_row_multiset,
    fail_first_task_attempt,
    get_final_plan,
    read_input_rows,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links", "kept"]


def get_shingles(text: str | None, n: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def brute_force_deduplicate(
    texts: dict[int, str | None], n: int, threshold: str
) -> list[tuple]:
    shingle_sets = {doc_id: get_shingles(text, n) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    link_counts = Counter()
    min_similarity = Fraction(threshold)
    for a, b in combinations(shingle_sets, 2):
        if (overlap := len(shingle_sets[a] & shingle_sets[b])) and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= min_similarity:
            link_counts.update((a, b))
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            d,
            len(shingle_sets[d]),
            min(components[d]),
            link_counts[d],
            d == min(components[d]),
        )
        for d in texts
    ]


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(0)
    duplicated_text = prose(rng, 150)
    shared_prefix = prose(rng, 120)
    long_text = prose(rng, 20_000)
    edit_chain = [prose(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    numbered_words = [f"w{number}" for number in range(30)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["TWO\nwords", "É", "é", "x y z " * 3, "x y z " * 50],
        *[duplicated_text] * 40,
        *(
            apply_random_edits(rng, duplicated_text, rng.randint(1, 6))
            for _ in range(120)
        ),
        *(shared_prefix + " " + prose(rng, rng.randint(1, 60)) for _ in range(60)),
        *(" ".join(numbered_words[:length]) for length in range(1, 31)),
        *edit_chain,
        *[
            long_text,
            apply_random_edits(rng, long_text, 200),
            long_text[: len(long_text) // 2],
        ],
        *(prose(rng, rng.randint(1, 100)) for _ in range(40)),
    ]
    return dict(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "n, threshold, block_rows", [(3, "0.9", 16), (5, "0.8", 1_000), (1, "0.5", 50)]
)
def test_edge_case_corpus_matches_brute_force(like_a_cluster, n, threshold, block_rows):
    texts = make_edge_case_corpus()
    result_df = jaccard_join(
        create_documents_df(like_a_cluster, texts.items()),
        n,
        float(threshold),
        block_rows,
    )
    assert to_row_multiset(result_df.select(COLUMNS)) == to_row_multiset(
        brute_force_deduplicate(texts, n, threshold)
    )


def test_pruning_connected_tiles_preserves_components_and_skips_most_tiles(
    spark, monkeypatch
):
    row_counts = []
    original_multiply = jaccard._multiply
    monkeypatch.setattr(
        jaccard,
        "_multiply",
        lambda df, *args: row_counts.append(df.count()) or original_multiply(df, *args),
    )
    template = prose(random.Random(2), 150)
    # Each text shares its first word with one neighbour and its last with the other, so no two collapse into one row.
    texts = make_edge_case_corpus() | {
        20_000 + n: f"{n // 2} {template} {(n + 1) // 2}" for n in range(600)
    }
    result_df = jaccard_join(
        create_documents_df(spark, texts.items()),
        3,
        0.9,
        block_rows=4,
        count_links=False,
    )
    assert to_row_multiset(result_df.drop("text_hash")) == to_row_multiset(
        [(*row[:3], row[4]) for row in brute_force_deduplicate(texts, 3, "0.9")]
    )
    # Without pruning, each of the 600 near-duplicates would be replicated to 150 tiles.
    assert len(row_counts) == 2 and all(row_counts) and sum(row_counts) < 6 * len(texts)


def test_texts_differing_only_in_unique_words_collapse_into_one_matrix_row(
    spark, monkeypatch
):
    row_counts = []
    original_multiply = jaccard._multiply
    monkeypatch.setattr(
        jaccard,
        "_multiply",
        lambda df, *args: row_counts.append(df.count()) or original_multiply(df, *args),
    )
    template = prose(random.Random(3), 150)
    rows = [
        (0, template),
        *((doc_id, f"{template} {doc_id}") for doc_id in range(1, 3_000)),
    ]
    result_df = jaccard_join(create_documents_df(spark, rows), 3, 0.9, block_rows=100)
    assert to_row_multiset(result_df.select("component_id", "n_links")) == {
        (0, 2_999): 3_000
    }
    assert sum(row_counts) < 10


@pytest.mark.parametrize("count_links", [True, False])
def test_collapsed_texts_link_directly_transitively_or_not_at_all(spark, count_links):
    def make_text(group: str, n_unique_words: int, variant: int) -> str:
        return " ".join(
            [
                *(f"{group}{n}" for n in range(18)),
                *(f"{group}{variant}-{n}" for n in range(n_unique_words)),
            ]
        )

    unique_word_counts = {"direct": 1, "apart": 2, "bridged": 2}
    texts = [
        make_text(group, n_unique_words, variant)
        for group, n_unique_words in unique_word_counts.items()
        for variant in range(3)
    ]
    texts = dict(enumerate([*texts, make_text("bridged", 0, 0)]))
    expected = brute_force_deduplicate(texts, 1, "0.9")
    assert [row[2] for row in expected] == [0, 0, 0, 3, 4, 5, 6, 6, 6, 6]
    result_df = jaccard_join(
        create_documents_df(spark, texts.items()), 1, 0.9, count_links=count_links
    ).drop("text_hash")
    assert to_row_multiset(result_df) == to_row_multiset(
        expected if count_links else [(*row[:3], row[4]) for row in expected]
    )


@pytest.mark.parametrize("dense_from", [0, 20, 10**9])
def test_overlap_counts_are_exact_with_dense_and_sparse_multiplication(
    monkeypatch, dense_from
):
    for name, value in {
        "DENSE_FROM": dense_from,
        "PANEL_CELLS": 200,
        "PAIRS_AT_ONCE": 50,
    }.items():
        monkeypatch.setattr(overlaps, name, value)
    rng = np.random.default_rng(0)
    left, right = (
        [np.unique(rng.zipf(1.3, rng.integers(1, 80))) for _ in range(n_rows)]
        for n_rows in (30, 17)
    )
    assert overlaps.compute_overlap_counts(left, right).tolist() == [
        [len({*a} & {*b}) for b in right] for a in left
    ]


def test_computes_shingle_document_frequencies_with_one_text_shuffle(spark):
    def list_frequency_buckets(batch, counted_sets):
        buckets_per_text = np.split(
            counted_sets.commonness, counted_sets.sizes.cumsum()[:-1]
        )
        return [
            batch["doc_id"],
            [sorted(buckets.tolist()) for buckets in buckets_per_text],
        ]

    texts = make_edge_case_corpus()
    docs = create_documents_df(spark, texts.items()).withColumn("text", encode_utf8())
    result_df = map_counted_sets(
        docs, 3, list_frequency_buckets, "doc_id long, commonness array<int>"
    )
    shingle_sets = {doc_id: get_shingles(text, 3) for doc_id, text in texts.items()}
    doc_frequencies = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    frequency_buckets = {
        shingle: math.ceil(4 * math.log2(count))
        for shingle, count in doc_frequencies.items()
    }
    assert dict(result_df.collect()) == {
        doc_id: sorted(map(frequency_buckets.get, shingles))
        for doc_id, shingles in shingle_sets.items()
    }
    assert "ReusedExchange" in get_final_plan(
        result_df
    ) and "hashpartitioning" not in get_final_plan(result_df)


def test_handles_duplicate_and_null_ids_column_conflicts_and_task_retries(spark):
    rng = random.Random(1)
    a, b, c = (prose(rng, 100) for _ in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, a + " more"),
        (2, b),
        (None, b + " more"),
        (None, c),
        (3, None),
        (4, None),
    ]
    docs = fail_first_task_attempt(create_documents_df(spark, rows)).withColumns(
        {name: F.lit(0) for name in ("private", "kept", "row")}
    )
    assert to_row_multiset(drop_near_duplicates(docs)) == to_row_multiset(
        [(*row, 0, 0, 0) for row in [(1, a), (2, b), (None, c), *rows[-2:]]]
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_documents_df(spark, []), threshold=0)


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(sample, "documents")}
    assert to_row_multiset(queries.near_duplicates(spark, sample)) == to_row_multiset(
        brute_force_deduplicate(texts, 3, "0.9")
    )
