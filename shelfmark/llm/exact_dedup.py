"""Exact deduplication of documents, ignoring whitespace, with no false positives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.naming import BLOCK_BYTES, assign_content_ids
from shelfmark.llm.verdicts import filter_documents, text_hash
from shelfmark.llm.words import WHITESPACE
from shelfmark.operators.skew import join_skewed


def remove_whitespace(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE.decode(), text
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose full texts are identical after removing ASCII whitespace.

    Returns one row per document: `doc_id`; `keep_id`, the id of the group's representative; `group_size`; `kept`;
    `text_sha256` of the text without whitespace, for comparing corpora; and `text_hash` of the original text.
    Grouping uses the collision-free ids from `assign_content_ids` and does not depend on either hash.

    The representative is the row with the most code points, with ties broken by smallest id, nulls last. Null, empty
    and blank texts form one group. Duplicate rows are each counted, and only one of them is kept.
    """
    text = F.coalesce("text", F.lit(""))
    normalised = docs.select(
        F.col("doc_id").cast("long"),
        text_hash(),
        F.length(text).alias("code_points"),
        remove_whitespace(text).cast("binary").alias("content"),
    )
    rows = assign_content_ids(
        normalised.withColumn("text_sha256", F.sha2("content", 256)),
        "content",
        block_bytes,
    )
    sort_key = F.struct(
        -F.col("code_points"), F.col("doc_id").isNull(), "doc_id", "text_hash", "row"
    )
    groups = rows.groupBy("identity").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return join_skewed(rows, groups, "identity").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one representative row per `find_exact_duplicates` group, with its columns unchanged."""
    return filter_documents(docs, find_exact_duplicates(docs))
