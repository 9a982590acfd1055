"""Synthetic text generators and simple parsing helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources.inputs import create_small_dataframe
from tests.support import read_input, to_records

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiou"
    for c in ("", "n", "ra", "lo", "ké", "stin", "mü")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "\x00 nul \x00\x00 \x1c\x1d\x85 controls",
    "Ünïcödé İ ſ ΟΔΟΣ 東京 🙂🙂 é ́ no break wide　space line separator",
    "  it's   they'll 'S\n\n\nwe've \r\n tab\tend  ",
    "<|endoftext|> and<|startoftext|>more",
    "a" * 5_000,
    "12345678901234567890 ### *** $% & | <b> ...!!!",
]


def prose(rng: random.Random, word_count: int) -> str:
    """Generate sentences of random words, with a space or newline between sentences."""
    words = rng.choices(VOCABULARY, k=word_count)
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, word_count, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def index_by_doc_id(df: DataFrame) -> dict[int, dict]:
    records = to_records(df)
    assert len({row["doc_id"] for row in records}) == len(records)
    return {row["doc_id"]: row for row in records}


def run_sql_on_documents(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", read_input(folder, "documents"))
        return pa.table(connection.sql(sql))
