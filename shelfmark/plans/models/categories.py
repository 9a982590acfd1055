"""Predict a bounding box's category from its size, aspect ratio and dataset.

The model is Gaussian naive Bayes: each category has a normal distribution of log size and of log aspect ratio,
and each dataset has its own class priors. Training is a single aggregation over the labelled boxes. Features are
rounded to integers so that their sums are exact and the model doesn't depend on row order.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import bbox_field, box_has_area
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.skew import join_skewed
from shelfmark.plans.common import build_asset_lookup
from shelfmark.plans.models.scores import report_scores
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.workspace import stage

FEATURES = ("size", "aspect")
# Labelled boxes with these id suffixes form the holdout set: one eighth of them, since ids are hexadecimal.
HOLDOUT_ID_SUFFIXES = ("0", "1")

# Features are natural logarithms scaled by 100, so one unit is about one percent.
_FIXED_POINT_SCALE = 100
# Each category gets one pseudo-observation with this variance, which regularizes those with few examples.
_PRIOR_VARIANCE = 30.0**2
_DEFAULT_FRAME_SIZE = {"width": 1920, "height": 1080}


def build_box_examples(tables: Tables) -> DataFrame:
    """Return one row per valid box on a known asset, with its id, data_name, category_id, features and `role`.

    The role is 'learn' or 'held_out' if the box's category exists, and 'unlabelled' if category_id is null.
    """
    boxes = tables["annotations"].filter(
        (F.col("annotation_type") == "bbox2d") & box_has_area()
    )
    boxes = join_skewed(
        boxes,
        build_asset_lookup(tables["assets"], "data_name", "width", "height"),
        "asset_id",
        "inner",
    )
    known_categories = tables["categories"].select(
        "category_id", F.lit(True).alias("is_labelled")
    )
    boxes = join_lookup(boxes, known_categories, "category_id")
    is_held_out = F.right("annotation_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    role = (
        F.when(F.col("category_id").isNull(), "unlabelled")
        .when(is_held_out, "held_out")
        .otherwise("learn")
    )
    log_width = _log_relative_size("width")
    log_height = _log_relative_size("height")
    examples = boxes.filter("is_labelled OR category_id IS NULL").select(
        "annotation_id",
        "data_name",
        "category_id",
        role.alias("role"),
        F.rint(_FIXED_POINT_SCALE * (log_width + log_height) / 2)
        .cast("bigint")
        .alias("size"),
        F.rint(_FIXED_POINT_SCALE * (log_height - log_width))
        .cast("bigint")
        .alias("aspect"),
    )
    return examples.distinct()


def train_category_model(examples: DataFrame) -> DataFrame:
    """Fit the model: a `boxes` count per data_name and category_id, and per-category feature means and variances."""
    terms = {"boxes": F.lit(1)}
    for feature in FEATURES:
        terms |= {
            f"{feature}_sum": F.col(feature),
            f"{feature}_squares": F.col(feature) * F.col(feature),
        }
    sums = [F.sum(name).alias(name) for name in terms]
    dataset_stats = stage(
        examples.withColumns(terms).groupBy("data_name", "category_id").agg(*sums)
    )

    box_count = F.col("boxes")
    distribution_columns = []
    for feature in FEATURES:
        mean = F.col(f"{feature}_sum") / box_count
        sum_squared_deviations = F.greatest(
            F.col(f"{feature}_squares") - box_count * mean * mean, F.lit(0.0)
        )
        variance = (sum_squared_deviations + _PRIOR_VARIANCE) / box_count
        distribution_columns += [
            mean.alias(f"{feature}_mean"),
            variance.alias(f"{feature}_variance"),
        ]
    category_stats = (
        dataset_stats.groupBy("category_id")
        .agg(*sums)
        .select("category_id", *distribution_columns)
    )
    return dataset_stats.select("data_name", "category_id", "boxes").join(
        category_stats, "category_id"
    )


def predict_categories(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add suggested_category_id and commonest_category_id, the majority-class baseline for the box's dataset.

    Candidates are the categories in the box's dataset, or all categories if the dataset has no training data.
    Either list has at most one entry per category.
    """
    parameter_columns = [
        name for name in model.columns if name not in ("data_name", "boxes")
    ]
    candidates = F.collect_list(F.struct(*parameter_columns, "boxes")).alias(
        "candidates"
    )
    global_candidates = (
        model.groupBy(*parameter_columns)
        .agg(F.sum("boxes").alias("boxes"))
        .agg(candidates)
    )
    with_candidates = join_lookup(
        examples,
        model.groupBy("data_name").agg(candidates),
        "data_name",
        nulls_match=True,
    )
    with_candidates = with_candidates.withColumn(
        "candidates", F.coalesce("candidates", global_candidates.scalar())
    )
    prediction_columns = {
        "suggested_category_id": _argmax_category(_log_odds),
        "commonest_category_id": _argmax_category(itemgetter("boxes")),
    }
    return with_candidates.withColumns(prediction_columns).drop("candidates")


def suggest_missing_category(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Predict a category for each unlabelled box, and report holdout accuracy against a majority-class baseline."""
    examples = stage(build_box_examples(open_tables(spark, data)))
    role = F.col("role")
    model = train_category_model(examples.filter(role == "learn"))
    predictions = stage(
        predict_categories(examples.filter(role != "learn"), model).drop(
            "data_name", *FEATURES
        )
    )
    metrics = predictions.filter(role == "held_out").agg(
        F.count("*").alias("held_out_boxes"),
        F.avg(F.equal_null("suggested_category_id", "category_id").cast("int")).alias(
            "accuracy"
        ),
        F.avg(F.equal_null("commonest_category_id", "category_id").cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report_scores("box categories", metrics, output)
    return predictions.select(
        "annotation_id",
        (role == "held_out").alias("is_held_out"),
        "suggested_category_id",
    )


def _log_relative_size(dimension: str) -> Column:
    """Return the log of the box's width or height as a fraction of the frame's."""
    frame_size = F.when(F.col(dimension) > 0, F.col(dimension)).otherwise(
        _DEFAULT_FRAME_SIZE[dimension]
    )
    return F.log(bbox_field(dimension)) - F.when(
        bbox_field("coord_sys") == "relative", 0.0
    ).otherwise(F.log(frame_size))


def _argmax_category(score_fn: Callable[[Column], Column]) -> Column:
    """Return the category_id of the highest-scoring candidate."""
    scored = F.transform(
        "candidates",
        lambda candidate: F.struct(
            score_fn(candidate), candidate["category_id"].alias("category_id")
        ),
    )
    return F.array_max(scored)["category_id"]


def _log_odds(candidate: Column) -> Column:
    log_score = F.log(candidate["boxes"])
    for feature in FEATURES:
        deviation = F.col(feature) - candidate[f"{feature}_mean"]
        variance = candidate[f"{feature}_variance"]
        log_score -= (deviation * deviation / variance + F.log(variance)) / 2
    return log_score
