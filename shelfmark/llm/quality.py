"""Document quality classifier using a support vector machine with Naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012): each n-gram indicator is scaled by its log-count ratio
between the two classes, and a linear model with hinge loss is fitted to the scaled vectors. The solver is the
dual coordinate descent of Hsieh et al. (2008), and Platt scaling converts margins to probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name, quoted
from shelfmark.llm.arrays import mix64, sigmoid, is_run_start
from shelfmark.llm.batches import cache_per_worker, encode_utf8, with_computed_columns
from shelfmark.llm.examples import (
    FEATURE_COUNT,
    SparseFeatureMatrix,
    sample_examples,
    build_feature_matrix,
)
from shelfmark.llm.words import Words

LONGEST_WORD_NGRAM = 2
LONGEST_SHAPE_NGRAM = 4
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 50
TOLERANCE = 0.1

# Character class of each byte for word shapes. Punctuation maps to itself; non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def ngram_indicators(texts: Sequence[bytes]) -> SparseFeatureMatrix:
    """Build binary features for the word n-grams and word-shape n-grams in each text.

    A shape encodes the classes of a word's first and last bytes, and whether it repeats the previous word. Shapes
    let patterns such as all caps, symbols, lists and repeated words generalise to unseen words.
    """
    words = Words(texts)
    hashes = words.hashes()
    is_repeat = ~(is_run_start(hashes) | is_run_start(words.rows))
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    shapes = mix64(first_class << 16 | last_class << 8 | is_repeat)
    ngrams = [
        *words.ngrams(hashes, LONGEST_WORD_NGRAM),
        *words.ngrams(shapes, LONGEST_SHAPE_NGRAM),
    ]
    return build_feature_matrix(
        len(texts),
        ((words.rows[is_valid], ngram[is_valid]) for _, ngram, is_valid in ngrams),
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over indicators scaled by `ratios` and L2-normalised, so scores are comparable across lengths."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: SparseFeatureMatrix) -> np.ndarray:
        norms = np.sqrt(texts.sums(self.ratios[texts.columns] ** 2))
        dot_products = texts.sums(
            self.ratios[texts.columns] * self.weights[texts.columns]
        )
        return (
            np.divide(dot_products, norms, out=np.zeros(len(texts)), where=norms > 0)
            + self.bias
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        ngrams = ngram_indicators(texts)
        return np.where(np.diff(ngrams.bounds) > 0, sigmoid(self.margins(ngrams)), 0.0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4_000,
    max_features: int = 15_000_000,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train a model on `labels`, which has `doc_id` and a boolean `label` that is true for high-quality documents.

    Training samples at most `max_per_label` documents per class and `max_features` n-grams in total. Once both
    classes reach the cap, scores therefore assume roughly balanced classes. Null labels are ignored. If either
    class has no examples, the model predicts the smoothed positive rate.
    """
    examples, is_positive = sample_examples(
        docs, labels, ngram_indicators, max_per_label, max_features
    )
    return fit(examples, is_positive, cost, smoothing)


def score_quality(
    docs: DataFrame, model: QualityModel, score: str = "score"
) -> DataFrame:
    """Add a `score` column with the probability that the full text is high quality. Requires no shuffle.

    Null or blank text scores 0 because it has no training value. Duplicate rows are scored independently.
    """
    get_model = cache_per_worker(
        docs.sparkSession, lambda fields: QualityModel(**fields), vars(model)
    )
    return with_computed_columns(
        docs,
        encode_utf8(),
        lambda texts: [get_model().scores(texts)],
        f"{quoted(score)} double",
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least `threshold`, preserving the input schema."""
    score_col = temp_column_name("score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def fit(
    examples: SparseFeatureMatrix,
    is_positive: np.ndarray,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Fit a model and calibrate its margins to log odds using out-of-fold predictions."""
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(FEATURE_COUNT, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )
    model = _fit_margins(examples, is_positive, cost, smoothing)
    margins = np.where(is_positive, 1.0, -1.0)
    if min(is_positive.sum(), (~is_positive).sum()) >= CALIBRATION_FOLDS:
        folds = (
            np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
            % CALIBRATION_FOLDS
        )
        for fold in range(CALIBRATION_FOLDS):
            train_indices = np.flatnonzero(folds != fold)
            holdout_indices = np.flatnonzero(folds == fold)
            fold_model = _fit_margins(
                examples.take(train_indices),
                is_positive[train_indices],
                cost,
                smoothing,
            )
            margins[holdout_indices] = fold_model.margins(
                examples.take(holdout_indices)
            )
    slope, intercept = platt_scaling(margins, is_positive)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def log_count_ratios(
    examples: SparseFeatureMatrix, is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed document frequency in the positive and negative classes.

    Features found in fewer than two examples get 0, since they could only cause overfitting.
    """
    pos, neg = (
        examples.take(np.flatnonzero(mask)).holders()
        for mask in (is_positive, ~is_positive)
    )
    ratios = np.zeros(FEATURE_COUNT, np.float32)
    active = np.flatnonzero(pos + neg > 1)
    # Smooth in proportion to class size so that rare features aren't biased towards the minority class.
    prior = 2 * smoothing / len(is_positive)
    ratios[active] = np.log(
        (pos[active] / is_positive.sum() + prior)
        / (neg[active] / (~is_positive).sum() + prior)
    )
    return ratios


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: Sequence[int],
    cost: float,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising (|w|^2 + b^2) / 2 + cost * hinge loss for (columns, values) vectors.

    Each step solves exactly for one example's Lagrange multiplier. Stops once all projected gradients are below
    `tolerance`, or after MAX_EPOCHS.
    """
    weights = np.zeros(FEATURE_COUNT, np.float32)
    bias = 0.0
    alphas = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            (columns, values), sign, old_alpha = vectors[i], signs[i], alphas[i]
            gradient = sign * (float(weights[columns] @ values) + bias) - 1
            new_alpha = alphas[i] = min(
                max(old_alpha - gradient / hessian_diag[i], 0.0), cost
            )
            if new_alpha != old_alpha:
                max_gradient = max(max_gradient, abs(gradient))
                weights[columns] += (new_alpha - old_alpha) * sign * values
                bias += (new_alpha - old_alpha) * sign
        if max_gradient < tolerance:
            break
    return weights, bias


def platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, steps: int = 30
) -> tuple[float, float]:
    """Fit a logistic curve from margins to labels using Newton's method, and return its slope and intercept."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    ridge = 1e-3
    for _ in range(steps):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + ridge * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge * coefs)
    return float(coefs[0]), float(coefs[1])


def _fit_margins(
    examples: SparseFeatureMatrix,
    is_positive: np.ndarray,
    cost: float,
    smoothing: float,
) -> QualityModel:
    ratios = log_count_ratios(examples, is_positive, smoothing)
    scaled = ((columns, ratios[columns]) for columns in examples.rows())
    vectors = [
        (columns, values / (np.linalg.norm(values) or 1)) for columns, values in scaled
    ]
    return QualityModel(
        ratios,
        *dual_coordinate_descent(vectors, np.where(is_positive, 1, -1).tolist(), cost),
    )
