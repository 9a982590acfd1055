"""Join keep/drop decisions back to their documents by id and text hash, so decisions don't need to store the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name
from shelfmark.operators.dedup import keep_one_per_key

_HASH = temp_column_name("text_hash")


def text_hash() -> Column:
    """Hash the `text` column to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the `docs` whose `doc_id` and `text_hash` are marked as `kept`, deduplicated by id and text."""
    retained_keys = decisions.filter("kept").select(
        F.struct("doc_id", "text_hash").alias(_HASH)
    )
    keyed_docs = docs.withColumn(
        _HASH, F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    )
    return keep_one_per_key(
        keyed_docs.join(retained_keys, _HASH, "left_semi"), _HASH, ["doc_id"]
    ).drop(_HASH)
