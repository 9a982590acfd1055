"""Tests for collision-free, block-based content IDs and for row selection in exact deduplication."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from pyspark.sql import functions as F

from shelfmark.llm import queries
from shelfmark.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfmark.llm.naming import _split_into_blocks, assign_content_ids
from shelfmark.plans import get_report_sql
from tests.llm.support import create_documents_df, prose, run_sql_on_documents
from tests.support import (
    to_row_multiset,
    diff_tables,
    fail_first_task_attempt,
    to_records,
)


def test_content_ids_match_string_equality_despite_hash_collisions(frame):
    strings = [
        bytes(byte_values)
        for length in range(9)
        for byte_values in product(b"a\x00", repeat=length)
    ]
    strings_df = frame(
        "original binary, content binary, identity int",
        *((s, s, 0) for s in strings * 2),
        (b"", None, 0),
    )
    rows_with_ids = to_records(
        assign_content_ids(
            fail_first_task_attempt(strings_df.repartition(3)),
            "content",
            block_bytes=2,
            buckets=1,
        )
    )
    assert len({row["row"] for row in rows_with_ids}) == 2 * len(strings) + 1
    assert len({(row["original"], row["identity"]) for row in rows_with_ids}) == len(
        strings
    )
    assert len({row["identity"] for row in rows_with_ids}) == len(strings)


def test_shared_block_content_is_emitted_once_per_batch(spark):
    strings_df = spark.range(0, 3_000, 1, 3).selectExpr(
        "struct(id) AS others", "X'61626364' AS content", "id AS string"
    )
    blocks_df = _split_into_blocks(strings_df, 2)
    assert tuple(blocks_df.agg(F.count("*"), F.count("block")).first()) == (6_000, 6)


def test_finds_duplicate_groups_and_canonical_rows_for_edge_cases(spark):
    long_text = prose(random.Random(0), 5_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\r\n\x0b\x0c")],
        *[
            (4, "ab c"),
            (5, "a bc"),
            (None, "a\tbc"),
            (6, "abc"),
            (7, "Abc"),
            (8, "a bc"),
        ],
        *[(9, "🙂x"), (9, "🙂x"), (9, "another text under the same id")],
        *[
            (10, long_text),
            (11, long_text.replace(" ", "  ")),
            (12, long_text + "."),
            (13, long_text[:9_000] + "!" + long_text[9_001:]),
        ],
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows).withColumns(
            {"kept": F.lit(0), "content": F.lit(0)}
        )
    )
    assert to_row_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_row_multiset(
        [
            *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
            *[(4, 4, 4, True), (5, 4, 4, False), (None, 4, 4, False), (6, 4, 4, False)],
            *[
                (7, 7, 1, True),
                (8, 8, 1, True),
                (9, 9, 2, True),
                (9, 9, 2, False),
                (9, 9, 1, True),
            ],
            *[
                (10, 11, 2, False),
                (11, 11, 2, True),
                (12, 12, 1, True),
                (13, 13, 1, True),
            ],
        ]
    )
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"").hexdigest()
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (None, "e"),
        (None, "d"),
        (4, None),
    ]
    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, rows).withColumns(
            {"kept": F.lit("x"), "text_hash": F.lit("y")}
        )
    )
    assert to_row_multiset(deduplicated_df) == to_row_multiset(
        [
            (*row, "x", "y")
            for row in [(2, "a  b"), (3, "c"), (3, "d"), (None, "e"), (4, None)]
        ]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    expected = run_sql_on_documents(get_report_sql(queries.exact_duplicates), sample)
    assert not diff_tables(queries.exact_duplicates(spark, sample).toArrow(), expected)
