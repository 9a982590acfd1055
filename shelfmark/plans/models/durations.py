"""Estimate a video's duration from its file size.

File size is approximately duration * pixels per second * encoding rate, where the rate is in bytes per pixel.
The model is the median rate per resolution, which is robust to outliers such as corrupt files.
Each median is shrunk towards the global median, more strongly for resolutions with fewer examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import all_of
from shelfmark.functions.values import is_finite_positive
from shelfmark.operators.combining import join_lookup
from shelfmark.plans.common import build_asset_lookup, build_file_lookup
from shelfmark.plans.models.scores import report_scores
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.workspace import stage

HOLDOUT_MODULUS = 5
# Weight of the global median in each resolution's rate, expressed as a number of videos.
PRIOR_VIDEOS = 10

_FORMAT_COLUMNS = ("width", "height", "frame_rate")
# Log rates are rounded to thousandths, so an exact median needs only a small histogram per task.
_FIXED_POINT_SCALE = 1000
# Bound on the exponent that keeps exp() finite and positive in double precision.
_MAX_LOG = 700.0


def build_video_examples(assets: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per video with a valid format and a stored file, with its measurements, size_bytes and `role`.

    The role is 'learn' or 'held_out' if the duration is known, otherwise 'unknown'.
    """
    is_valid_video = (F.col("source_type") == "video") & all_of(
        is_finite_positive(F.col(name)) for name in _FORMAT_COLUMNS
    )
    videos = build_asset_lookup(
        assets.filter(is_valid_video), "uri", "duration", *_FORMAT_COLUMNS
    )
    file_sizes = build_file_lookup(
        objects.filter(F.col("size_bytes") > 0), "size_bytes"
    )
    labelled_role = F.when(
        F.col("asset_id") % HOLDOUT_MODULUS == 0, "held_out"
    ).otherwise("learn")
    role = F.when(is_finite_positive(F.col("duration")), labelled_role).otherwise(
        "unknown"
    )
    return (
        join_lookup(videos, file_sizes, "uri", "inner")
        .drop("uri")
        .withColumn("role", role)
    )


def estimate_durations(videos: DataFrame, examples: DataFrame) -> DataFrame:
    """Add estimated_duration in seconds, fitted on `examples`; it is null only if `examples` is empty."""
    log_rate = _log_bytes_per_pixel_rate() - F.log("duration")
    rates = examples.withColumn(
        "rate", F.rint(_FIXED_POINT_SCALE * log_rate).cast("bigint")
    )
    resolution_stats = rates.groupBy("width", "height").agg(
        F.median("rate").alias("rate"), F.count("*").alias("videos")
    )
    with_rates = join_lookup(videos, resolution_stats, ["width", "height"]).fillna(
        0, ["rate", "videos"]
    )
    weighted_sum = (
        F.col("videos") * F.col("rate")
        + PRIOR_VIDEOS * rates.agg(F.median("rate")).scalar()
    )
    with_rates = with_rates.withColumn(
        "rate", weighted_sum / (F.col("videos") + PRIOR_VIDEOS)
    ).drop("videos")
    log_duration = _log_bytes_per_pixel_rate() - F.col("rate") / _FIXED_POINT_SCALE
    estimate = F.exp(
        F.least(F.greatest(log_duration, F.lit(-_MAX_LOG)), F.lit(_MAX_LOG))
    )
    return with_rates.withColumn(
        "estimated_duration", F.when(F.col("rate").isNotNull(), estimate)
    ).drop("rate")


def estimate_missing_duration(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate missing video durations, and report the median relative error on the holdout set."""
    inputs = open_tables(spark, data)
    videos = stage(build_video_examples(inputs["assets"], inputs["stored_objects"]))
    role = F.col("role")
    predictions = estimate_durations(
        videos.filter(role != "learn"), videos.filter(role == "learn")
    )
    relative_error = F.abs(F.col("estimated_duration") - F.col("duration")) / F.col(
        "duration"
    )
    metrics = predictions.filter(role == "held_out").agg(
        F.count("*").alias("held_out_videos"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    )
    report_scores("video durations", metrics, output)
    return predictions.select(
        "asset_id", (role == "held_out").alias("is_held_out"), "estimated_duration"
    )


def _log_bytes_per_pixel_rate() -> Column:
    """Return log(file size / pixels per second)."""
    return F.log("size_bytes") - F.log("width") - F.log("height") - F.log("frame_rate")
