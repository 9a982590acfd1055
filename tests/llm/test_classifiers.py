"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import quality, queries, toxicity
from shelfmark.llm.examples import sample_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import read_input_rows, explain_plan, read_input, to_records

# Synthetic insults: any stem can be combined with any ending.
INSULT_STEMS = ("zzorg", "quuxl", "vrrex")
ENDINGS = ("a", "en", "ish", "o", "ul")


def junk(rng: random.Random, word_count: int) -> str:
    """Generate synthetic low-quality text by corrupting every word."""
    corrupt_word = rng.choice(
        [
            lambda w: w.upper() + "!!",
            lambda w: w + "###",
            lambda w: w + " |",
            lambda w: f"{w} " * 8,
        ]
    )
    return " ".join(map(corrupt_word, prose(rng, word_count).split()))


def insulting(rng: random.Random, word_count: int, endings=ENDINGS) -> str:
    words = prose(rng, word_count).split(" ")
    for stem in rng.sample(INSULT_STEMS, 2):
        words.insert(rng.randrange(len(words)), stem + rng.choice(endings))
    return " ".join(words)


@pytest.fixture(scope="module")
def quality_model(spark, frame):
    rng = random.Random(1)
    docs = create_documents_df(
        spark,
        [
            (n, (prose if n % 5 else junk)(rng, rng.randint(20, 300)))
            for n in range(300)
        ],
    )
    invalid_labels = [(3, None), (None, True), (999, False)]
    labels = frame(
        "doc_id long, label boolean",
        *((n, n % 5 > 0) for n in range(300)),
        *invalid_labels,
    )
    return quality.train_quality_model(docs, labels)


@pytest.fixture(scope="module")
def toxicity_model(spark, frame):
    """Train on positive-unlabelled data: half of the toxic documents are labelled, with no negative labels."""
    rng = random.Random(2)
    docs = create_documents_df(
        spark,
        [
            (n, (prose if n % 10 else insulting)(rng, rng.randint(20, 200)))
            for n in range(800)
        ],
    )
    positives_df = frame(
        "doc_id long", *((n,) for n in range(0, 800, 20)), (0,), (None,), (5_000,)
    )
    return toxicity.train_toxicity_model(docs, positives_df, prior=0.1)


def test_quality_prediction_is_independent_of_text_length(spark, quality_model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, length)
        for length in (15, 200, 50_000)
        for generate_text in (prose, junk)
    ]
    scores = index_by_doc_id(
        quality.score_quality(
            create_documents_df(spark, enumerate(texts)), quality_model
        )
    )
    assert [scores[n]["score"] > 0.5 for n in range(6)] == [True, False] * 3


def test_quality_filter_preserves_columns_and_evaluates_udf_once(spark, quality_model):
    rng = random.Random(4)
    rows = [(1, prose(rng, 80)), (2, junk(rng, 80)), (3, None), (4, " ")]
    docs = create_documents_df(spark, rows).withColumn("score", F.lit("mine"))
    filtered_df = quality.filter_by_quality_score(docs, quality_model, 0.3)
    assert [(row["doc_id"], row["score"]) for row in to_records(filtered_df)] == [
        (1, "mine")
    ]
    assert (
        explain_plan(
            quality.score_quality(docs, quality_model).filter("score > 0.3")
        ).count("ArrowEvalPython")
        == 1
    )


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 2)).astype(np.float32)
    labels = np.where(points @ [1, -2] + rng.normal(size=40) > 0, 1, -1)
    weights, bias = quality.dual_coordinate_descent(
        [(np.arange(2), p) for p in points], labels.tolist(), 0.2, 1e-6
    )

    def compute_loss(params: np.ndarray) -> np.ndarray:
        hinge = np.maximum(0, 1 - labels * (params[:, :2] @ points.T + params[:, 2:]))
        return (params**2).sum(axis=1) / 2 + 0.2 * hinge.sum(axis=1)

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert (
        compute_loss(np.array([[*weights[:2], bias]]))[0]
        <= compute_loss(grid).min() + 1e-3
    )


def test_log_count_ratio_sign_indicates_feature_class():
    examples = quality.SparseFeatureMatrix(
        np.array([0, 2, 5, 7, 9]), np.array([0, 2, 0, 2, 3, 1, 2, 1, 2])
    )
    ratios = quality.log_count_ratios(
        examples, np.array([True, True, False, False]), smoothing=1
    )
    assert ratios[:5] == pytest.approx([np.log(3), -np.log(3), 0, 0, 0])


def test_detects_toxic_text_without_negative_labels(spark, toxicity_model):
    rng = random.Random(5)
    toxic = [insulting(rng, 100) for _ in range(20)] + [
        insulting(rng, 100, ["ette"]).upper()
    ]
    toxic.append(prose(rng, 50_000) + " " + insulting(rng, 10))
    clean = [prose(rng, length) for length in (*[100] * 20, 50_000)]
    scores = index_by_doc_id(
        toxicity.score_toxicity(
            create_documents_df(spark, enumerate(toxic + clean)), toxicity_model
        )
    )
    assert [scores[n]["score"] >= 0.7 for n in sorted(scores)] == [True] * len(
        toxic
    ) + [False] * len(clean)


@pytest.mark.parametrize("confirmed_margin", [0.0, 9.0])
def test_risk_gradient_matches_finite_differences_of_absolute_risks(confirmed_margin):
    is_confirmed = np.arange(12) < 4
    margins = np.random.default_rng(1).normal(size=12) + np.where(
        is_confirmed, confirmed_margin, 0
    )
    assert (toxicity.estimate_risks(margins, is_confirmed, 0.3)[1] < 0) == (
        confirmed_margin > 0
    )

    def compute_risk(perturbed_margins: np.ndarray) -> float:
        return sum(
            map(abs, toxicity.estimate_risks(perturbed_margins, is_confirmed, 0.3))
        )

    numerical_gradient = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in np.eye(12) * 1e-6
    ]
    assert toxicity.risk_gradient(margins, is_confirmed, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_scoring_handles_edge_case_rows_and_empty_input(
    spark, quality_model, toxicity_model
):
    docs = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    ).withColumn("score", F.lit("mine"))
    for score_fn, model in (
        (quality.score_quality, quality_model),
        (toxicity.score_toxicity, toxicity_model),
    ):
        scored = to_records(score_fn(docs, model))
        assert len(scored) == len(EDGE_CASE_TEXTS) + 2
        assert all(0 <= row["score"] <= 1 for row in scored)
        assert all(
            row["score"] < 0.1 for row in scored if not (row["text"] or "").strip()
        )
        assert score_fn(docs.limit(0), model).collect() == []


def test_models_fall_back_to_prior_without_enough_training_data(spark, frame):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "some words")])
    labels = frame("doc_id long, label boolean", (1, True))
    assert quality.score_quality(
        single_doc_df, quality.train_quality_model(empty_df, labels)
    ).first().score == pytest.approx(0.5)
    assert quality.score_quality(
        single_doc_df, quality.train_quality_model(single_doc_df, labels)
    ).first().score == pytest.approx(2 / 3)
    model = toxicity.train_toxicity_model(single_doc_df, empty_df, prior=0.2)
    assert toxicity.score_toxicity(single_doc_df, model).first().score == pytest.approx(
        0.2
    )
    with pytest.raises(ValueError, match="prior"):
        toxicity.train_toxicity_model(single_doc_df, single_doc_df, prior=1)


def test_sampling_respects_row_and_feature_limits_regardless_of_partitioning(
    spark, frame
):
    rng = random.Random(6)
    rows = [(n, prose(rng, 30)) for n in range(60)]
    labels = frame("doc_id long, label boolean", *((n, n % 2 == 0) for n in range(200)))
    examples, sampled_labels = sample_examples(
        create_documents_df(spark, rows * 2),
        labels,
        quality.ngram_indicators,
        10,
        10**6,
    )
    assert (sampled_labels.sum(), (~sampled_labels).sum()) == (10, 10)
    capped_examples, _ = sample_examples(
        create_documents_df(spark, rows, 1), labels, quality.ngram_indicators, 10, 500
    )
    assert 400 < len(capped_examples.columns) <= 500
    assert np.array_equal(
        capped_examples.columns, examples.columns[: len(capped_examples.columns)]
    )


QUERIES = [
    (queries.quality_scores, "quality", 5, 0, 0.3),
    (queries.toxicity_scores, "toxic", 3, 1, 0.7),
]


@pytest.mark.parametrize("query, label, folds, test_fold, threshold", QUERIES)
def test_per_class_recall_on_held_out_sample_documents(
    spark, data_root, query, label, folds, test_fold, threshold
):
    data_dir = str(data_root / "sf0.1")
    scored = index_by_doc_id(query(spark, data_dir))
    assert len(scored) == len(read_input(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(n).encode()) % folds == test_fold)
        for n, row in scored.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= threshold) for row in scored.values()
    )
    test_labels = [
        row
        for row in read_input_rows(data_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for true_label, min_recall in ((0, 0.97), (1, 0.99 if label == "quality" else 0.8)):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]]["predicted"] == true_label
                    for row in test_labels
                    if row[label] == true_label
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize("query, label", [case[:2] for case in QUERIES])
def test_held_out_labels_do_not_leak_into_training(
    spark, sample, tmp_path, query, label
):
    scored = index_by_doc_id(query(spark, sample))
    labels = read_input_rows(sample, "labels")
    flipped_labels = [
        row | {label: 1 - row[label]} if scored[row["doc_id"]]["held_out"] else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(read_input(sample, "documents"), tmp_path / "documents.parquet")
    assert index_by_doc_id(query(spark, str(tmp_path))) == scored
