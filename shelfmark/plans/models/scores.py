"""Report model evaluation metrics on the holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfmark.sources.manifests import latest_version, publish_manifest
from shelfmark.sources.workspace import output_folder

logger = logging.getLogger(__name__)


def report_scores(model_name: str, metrics: DataFrame, output: str | None) -> None:
    """Log a single row of metrics and write it under `output` as the next versioned JSON file."""
    values = metrics.first().asDict()
    logger.info("%s on held-out rows: %s", model_name, values)
    folder = output_folder(metrics.sparkSession, output, "model") / "scores"
    publish_manifest(
        folder, latest_version(folder) + 1, {"model": model_name, **values}
    )
