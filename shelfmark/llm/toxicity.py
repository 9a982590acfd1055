"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic examples but rarely clean ones. Unlabelled text is a mixture in which a fraction `prior` is
toxic, so the risk on clean text can be estimated as the risk on unlabelled text minus `prior` times the risk on
toxic text. Overfitting drives this estimate below zero. Following Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator" (2017), training then reverses the gradient of that term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import lengths_to_parent_indices, sigmoid
from shelfmark.llm.batches import cache_per_worker, encode_utf8, with_computed_columns
from shelfmark.llm.examples import (
    FEATURE_COUNT,
    SparseFeatureMatrix,
    sample_examples,
    build_feature_matrix,
)
from shelfmark.llm.words import Words
from shelfmark.operators.combining import union_all

STEM_BYTES = (4, 6)
# Minimum log-likelihood ratio for a term to count as significantly more frequent in toxic text.
MIN_EVIDENCE = 4.0
# Minimum estimated fraction of toxic texts among those containing a term for it to be selected as a feature.
MIN_PRECISION = 0.6
STEPS = 300
MOMENTUM = 0.9
# Separate learning rates: a term occurs in few examples and the bias in all, so their gradients differ in scale.
TERM_RATE, BIAS_RATE = 30.0, 2.0
L1_PENALTY = 2e-5
TERMS_PER_PAGE = 500

_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def term_indicators(texts: Sequence[bytes]) -> SparseFeatureMatrix:
    """Build binary features for each text's lowercased words and their prefixes, which are robust to inflection."""
    words = Words(
        [
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_PUNCTUATION_TO_SPACE)
            for text in texts
        ]
    )
    terms = [(words.rows, words.hashes())]
    for length in STEM_BYTES:
        has_stem = words.ends - words.starts >= length
        starts = words.starts[has_stem]
        terms.append(
            (words.rows[has_stem], ~words.span_hashes(starts, starts + length))
        )
    return build_feature_matrix(len(texts), terms)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which each term present adds its weight, regardless of position or surrounding clean text.

    Long texts match more terms by chance. To compensate, `discount` scales a penalty on the log of the term count.
    """

    weights: np.ndarray
    bias: float
    discount: float = 0.0

    def margins(self, texts: SparseFeatureMatrix) -> np.ndarray:
        return (
            texts.sums(self.weights[texts.columns])
            + self.bias
            - self.discount * _log_length_factor(texts)
        )


def train_toxicity_model(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_per_class: int = 6_000,
    max_features: int = 15_000_000,
) -> ToxicityModel:
    """Train a model with documents whose `doc_id` is in `confirmed_toxic` as positives and all `docs` as unlabelled.

    `prior` is the estimated fraction of `docs` that are toxic. Training samples at most `max_per_class` positive
    and as many unlabelled documents, with up to `max_features` terms in total. Null and unknown ids are ignored.
    If there are no positives, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, not at {prior}")
    label_dfs = (
        df.select("doc_id", F.lit(label).alias("label"))
        for df, label in ((confirmed_toxic, True), (docs, False))
    )
    examples, is_positive = sample_examples(
        docs, union_all(label_dfs), term_indicators, max_per_class, max_features
    )
    return fit(examples, is_positive, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability, from 0 to 1, that any part of the text is toxic. Does not shuffle.

    Null or blank text gets a low score based only on the bias. Duplicate rows are scored individually.
    """
    get_model = cache_per_worker(
        docs.sparkSession, lambda fields: ToxicityModel(**fields), vars(model)
    )
    return with_computed_columns(
        docs,
        encode_utf8(),
        lambda texts: [sigmoid(get_model().margins(term_indicators(texts)))],
        "score double",
    )


def fit(
    examples: SparseFeatureMatrix, is_positive: np.ndarray, prior: float
) -> ToxicityModel:
    """Minimise the non-negative PU risk by full-batch gradient descent, constraining term weights to be >= 0."""
    weights = np.zeros(FEATURE_COUNT, np.float32)
    bias = float(np.log(prior / (1 - prior)))
    if is_positive.all() or not is_positive.any():
        return ToxicityModel(weights, bias)
    selected_features = examples.only(
        _is_informative(examples, is_positive, prior)[examples.columns]
    )
    terms, column_indices = np.unique(selected_features.columns, return_inverse=True)
    row_indices = lengths_to_parent_indices(np.diff(selected_features.bounds))
    term_weights = np.zeros(len(terms))
    velocity = np.zeros(len(terms))
    # The bias and length discount are shared by all examples and multiply `shared_features` in each margin.
    shared_weights = np.array([bias, 0.0])
    shared_velocity = np.zeros(2)
    shared_features = np.column_stack(
        [np.ones(len(examples)), -_log_length_factor(examples)]
    )
    for _ in range(STEPS):
        gradient = risk_gradient(
            selected_features.sums(term_weights[column_indices])
            + shared_features @ shared_weights,
            is_positive,
            prior,
        )
        velocity = (
            MOMENTUM * velocity * (term_weights > 0)
            + np.bincount(column_indices, gradient[row_indices], len(terms))
            + L1_PENALTY
        )
        shared_velocity = MOMENTUM * shared_velocity + gradient @ shared_features
        term_weights = np.maximum(term_weights - TERM_RATE * velocity, 0)
        shared_weights = np.maximum(
            shared_weights - BIAS_RATE * shared_velocity, [-np.inf, 0]
        )
    weights[terms] = term_weights
    return ToxicityModel(weights, *shared_weights.tolist())


def estimate_risks(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, float]:
    """Estimate the logistic loss on toxic text and on clean text, each weighted by its class prior."""
    toxic_risk = prior * np.logaddexp(0, -margins[is_positive]).mean()
    return float(toxic_risk), float(
        _clean_sample_weights(is_positive, prior) @ np.logaddexp(0, margins)
    )


def risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the total risk's gradient with respect to the margins, negating the clean term if its risk is negative."""
    scores = sigmoid(margins)
    _, clean_risk = estimate_risks(margins, is_positive, prior)
    toxic_gradient = is_positive * prior / is_positive.sum() * (scores - 1)
    return (
        toxic_gradient
        + np.sign(clean_risk) * _clean_sample_weights(is_positive, prior) * scores
    )


def _log_length_factor(texts: SparseFeatureMatrix) -> np.ndarray:
    return np.log1p(np.diff(texts.bounds) / TERMS_PER_PAGE)


def _clean_sample_weights(is_positive: np.ndarray, prior: float) -> np.ndarray:
    """Return sample weights that estimate the clean class as the unlabelled data minus its toxic fraction."""
    return np.where(is_positive, -prior / is_positive.sum(), 1 / (~is_positive).sum())


def _is_informative(
    examples: SparseFeatureMatrix, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return a feature selection mask. This prevents overfitting to rare words when there are few positives."""
    in_positive = np.repeat(is_positive, np.diff(examples.bounds))
    doc_counts = np.bincount(examples.columns, minlength=FEATURE_COUNT)
    terms, positive_counts = np.unique(
        examples.columns[in_positive], return_counts=True
    )
    total_counts = doc_counts[terms]
    positive_fraction = is_positive.mean()
    unlabelled_counts = total_counts - positive_counts
    log_likelihood_ratio = positive_counts * np.log(
        positive_counts / (total_counts * positive_fraction)
    )
    log_likelihood_ratio += unlabelled_counts * np.log(
        np.maximum(unlabelled_counts, 1) / (total_counts * (1 - positive_fraction))
    )
    meets_precision = (
        prior * positive_counts / positive_fraction
        >= MIN_PRECISION * unlabelled_counts / (1 - positive_fraction)
    )
    is_selected = np.zeros(FEATURE_COUNT, bool)
    is_selected[terms] = (
        meets_precision & (log_likelihood_ratio >= MIN_EVIDENCE) & (positive_counts > 1)
    )
    return is_selected
