"""Queries that run the operators on a corpus folder with production settings.

The folder contains `documents.parquet` (doc_id, text, ...) and `labels.parquet` (doc_id, quality, toxic). If a report
or its leading columns can be expressed in SQL, a DuckDB query of the same name is stored next to this module.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import bpe
from shelfmark.llm.batches import encode_utf8
from shelfmark.llm.exact_dedup import find_exact_duplicates
from shelfmark.llm.jaccard import jaccard_join
from shelfmark.llm.packing import pack_documents
from shelfmark.llm.pseudonyms import pseudonymise
from shelfmark.llm.quality import QualityModel, score_quality, train_quality_model
from shelfmark.llm.repetition import apply_repetition_rules
from shelfmark.llm.sharding import assign_shards
from shelfmark.llm.tokens import TOKEN_ID_DTYPE
from shelfmark.llm.toxicity import score_toxicity, train_toxicity_model
from shelfmark.operators.graphs import link_by_shared_value
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.workspace import stage

logger = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
END_OF_DOCUMENT = 1
NUM_SHARDS = 16

SECRET_CONFIG_KEY = "spark.shelfmark.pseudonyms.secret"
DRY_RUN_KEY = "for trial runs only"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    docs = _read_documents(spark, folder)
    return _select_predictions(
        score_quality(docs, build_quality_model(spark, folder)),
        _is_quality_holdout(),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out of training.

    Toxic training labels are the positive examples. The other labels are only used to estimate the class prior.
    """
    docs = _read_documents(spark, folder)
    is_holdout = _fold_index(3) == 1
    labels = InputFolder(spark, folder)["labels"].filter(~is_holdout)
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    model = train_toxicity_model(
        docs.filter(~is_holdout),
        labels.filter("toxic = 1"),
        prior=(num_toxic + 1) / (num_labelled + 2),
    )
    return _select_predictions(
        score_toxicity(docs, model), is_holdout, TOXICITY_THRESHOLD
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode(
        _read_documents(spark, folder),
        _resolve_vocabulary_path(tokenizer_dir, BYTE_RANKS_FILE),
        and_decode=True,
    ).select(
        "doc_id",
        F.floor(F.length("ids") / TOKEN_ID_DTYPE.itemsize).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return build_training_pieces(_read_documents(spark, folder), tokenizer_dir).drop(
        "ids"
    )


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the repetition rules."""
    report = apply_repetition_rules(_read_documents(spark, folder)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *leading_cols, *(name for name in report.columns if name not in leading_cols)
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by size and co-locating identical texts where they fit.

    A document's size is its text length in bytes plus one separator byte. Null text is treated as empty.
    """
    docs = stage(
        _read_documents(spark, folder).select(
            "doc_id",
            (F.length(encode_utf8()).cast("long") + 1).alias("size"),
            F.crc32(encode_utf8()).alias("text_crc32"),
            F.unhex(F.sha2(encode_utf8(), 256)).alias("digest"),
        )
    )
    sharded = assign_shards(
        docs.drop("digest"), link_by_shared_value(docs, "doc_id", "digest"), NUM_SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from that group."""
    return find_exact_duplicates(_read_documents(spark, folder)).drop("text_hash")


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with personal identifiers pseudonymised, and the list of pseudonyms used."""
    pseudonymised = pseudonymise(
        _read_documents(spark, folder), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph.

    Documents are linked when their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    return jaccard_join(
        _read_documents(spark, folder), words_per_shingle=3, threshold=0.9
    ).drop("text_hash")


def build_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model for a corpus folder, holding out 20% of the labels for testing."""
    labels = InputFolder(spark, folder)["labels"].filter(~_is_quality_holdout())
    return train_quality_model(
        _read_documents(spark, folder),
        labels.select("doc_id", (F.col("quality") == 1).alias("label")),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `pack_documents` with the production tokenizer and context length, adding a CRC-32 of each piece's ids."""
    pieces = pack_documents(
        docs,
        _resolve_vocabulary_path(tokenizer_dir, TOKENIZER_FILE),
        CONTEXT_LENGTH,
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read the key from the session config. Falls back to a public dry-run key, whose pseudonyms anyone can reverse."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        logger.warning(
            "%s is not set, so pseudonyms are made with a public key and protect nobody",
            SECRET_CONFIG_KEY,
        )
    return key or DRY_RUN_KEY


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return InputFolder(spark, folder)["documents"].select("doc_id", "text")


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the local directory in $TOKENIZER_DIR."""
    return f"{tokenizer_dir or 'file://' + str(Path(os.environ['TOKENIZER_DIR']).absolute())}/{filename}"


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_index(5) == 0


def _select_predictions(
    scored_docs: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
