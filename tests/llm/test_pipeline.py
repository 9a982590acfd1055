"""Tests that each stage of the corpus pipeline processes the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from shelfmark.sources.workspace import stage
from tests.llm.support import apply_random_edits
from tests.support import read_input_rows, to_records

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, pseudonyms string"

# Test value, not a real card number.
CARD_NUMBER = "4111111111111111"


def test_injected_cases_are_handled_by_expected_stage(spark, frame, sample):
    high_quality_ids = {
        row["doc_id"]
        for row in read_input_rows(sample, "labels")
        if row["quality"] == 1
    }
    long_docs = [
        row for row in read_input_rows(sample, "documents") if row["n_chars"] > 3_000
    ]
    text_by_lang = {
        row["lang"]: row["text"]
        for row in long_docs
        if row["doc_id"] in high_quality_ids
    }
    a, b, c, d = text_by_lang.values()
    input_rows = [
        *[
            (1, a),
            (2, b),
            (3, f"{c} {CARD_NUMBER} on 1 May 1990."),
            (None, "\n".join([d] * 8)),
        ],
        *[(4, " ".join(word.upper() + "!!" for word in a.split())), (5, None), (6, "")],
        *[(7, a), (1, a), (8, a.replace(" ", "\n", 3))],
        (9, apply_random_edits(random.Random(0), b, 4) + " end"),
    ]
    docs = frame(
        COLUMNS,
        *(
            (doc_id, text, None, None, None, "mine", "mine")
            for doc_id, text in input_rows
        ),
    )
    expected_ids_per_stage = [
        [1, 1, 2, 3, None, 7, 8, 9],
        [1, 2, 3, None, 9],
        [1, 2, 3, None],
        [1, 2, 3, None],
    ]
    for (stage_name, transform), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        input_df, docs = docs, stage(transform(spark, docs, sample))
        assert docs.dtypes == input_df.dtypes, stage_name
        assert Counter(row["doc_id"] for row in to_records(docs)) == Counter(
            expected_ids
        ), stage_name

    output_by_id = {row["doc_id"]: row for row in to_records(docs)}
    assert (
        output_by_id[1]["text"],
        output_by_id[1]["score"],
        output_by_id[1]["pseudonyms"],
    ) == (a, "mine", "mine")
    assert CARD_NUMBER not in output_by_id[3]["text"] and output_by_id[3][
        "n_chars"
    ] == len(output_by_id[3]["text"])
    assert {
        row["doc_id"]
        for row in to_records(corpus_pipeline.pack_sequences(spark, docs, sample))
    } == output_by_id.keys()


def test_every_stage_handles_empty_input(spark, frame, sample):
    for stage_name, transform in corpus_pipeline.STAGES:
        assert transform(spark, frame(COLUMNS), sample).collect() == [], stage_name


def test_end_to_end_run_packs_high_quality_texts_without_duplicates(spark, sample):
    texts = {
        row["doc_id"]: "".join(row["text"].split())
        for row in read_input_rows(sample, "documents")
    }
    packed_doc_ids = {
        row["doc_id"] for row in to_records(corpus_pipeline.run(spark, sample))
    }
    packed_texts = {texts[doc_id] for doc_id in packed_doc_ids}
    assert len(packed_texts) == len(packed_doc_ids)
    confusion_matrix = Counter(
        (row["quality"], texts[row["doc_id"]] in packed_texts)
        for row in read_input_rows(sample, "labels")
    )
    assert (
        confusion_matrix[0, True] <= 1
        and confusion_matrix[1, True] > 8 * confusion_matrix[1, False]
    )
