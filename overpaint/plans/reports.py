"""Job reporting: log metrics and write them as JSON alongside the job's output."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.sources import storage

log = logging.getLogger("overpaint")


def publish_report(
    spark: SparkSession, location: str, job_name: str, metrics: Mapping[str, Any]
) -> None:
    """Log a job's metrics and write them to its output directory, under a filename that Spark readers ignore."""
    log.info("%s: %s", job_name, json.dumps(metrics))
    storage.write_json(spark, f"{location}/_report.json", metrics)


def read_report(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read the metrics of the last job that wrote to ``location``."""
    return storage.read_json(spark, f"{location}/_report.json")


def report_skipped(
    df: DataFrame, is_valid: Column, key_col: str, description: str
) -> int:
    """Return the number of rows that fail ``is_valid``. If there are any, log the count and their smallest key."""
    total_count, skipped_count, min_key = df.agg(
        F.count("*"), F.count_if(~is_valid), F.min(F.when(~is_valid, F.col(key_col)))
    ).first()
    if skipped_count:
        log.warning(
            "Skipped %d of %d %s; the first has %s %s",
            skipped_count,
            total_count,
            description,
            key_col,
            min_key,
        )
    return skipped_count
