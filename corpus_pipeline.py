"""Build packed training sequences from raw documents: filter, deduplicate, pseudonymise PII and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input schema, including any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name
from shelfmark.llm.exact_dedup import drop_exact_duplicates
from shelfmark.llm.jaccard import drop_near_duplicates
from shelfmark.llm.pseudonyms import pseudonymise
from shelfmark.llm.quality import filter_by_quality_score
from shelfmark.llm.queries import (
    QUALITY_THRESHOLD,
    get_pseudonym_key,
    build_quality_model,
    build_training_pieces,
)
from shelfmark.session import open_session
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.workspace import restage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Drops null and blank texts."""
    return filter_by_quality_score(
        docs, build_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Keeps the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts without words never match.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. Keeps every row and recomputes `n_chars` for modified texts."""
    pseudonyms_col = temp_column_name("pseudonyms")
    masked_df = pseudonymise(docs, get_pseudonym_key(spark), listed_as=pseudonyms_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked_df = masked_df.withColumn(
            "n_chars",
            F.when(F.size(pseudonyms_col) > 0, length).otherwise(F.col("n_chars")),
        )
    return masked_df.drop(pseudonyms_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its token ids. Null or empty text yields only an EOS token."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("pii_pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet for the next."""
    docs = InputFolder(spark, sf_dir)["documents"]
    for _, stage_fn in STAGES:
        docs = restage(stage_fn(spark, docs, sf_dir), docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the pieces of the training sequences"
    )
    arguments = parser.parse_args()
    run(open_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
