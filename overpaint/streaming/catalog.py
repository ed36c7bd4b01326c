"""Streaming jobs that incrementally update the bronze and silver layers."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from overpaint.operators.deliveries import parse_delivery_lines, records
from overpaint.plans.bronze import with_lineage
from overpaint.plans.silver import append_to_silver
from overpaint.schemas import CATALOG, CATALOG_VERSION, DELIVERIES
from overpaint.settings import CleaningRules
from overpaint.streaming.files import Feed


def ingest_deliveries(
    spark: SparkSession, source: Feed, bronze_location: str
) -> StreamingQuery:
    """Append delivery records to bronze with their delivery ID and line number. New versions of a path are appended too."""
    records_df = records(
        parse_delivery_lines(source.read(spark, DELIVERIES)),
        "delivery_id",
        "line_no",
        "path",
    )
    return source.append_to(
        with_lineage(records_df, {"schema_version": CATALOG_VERSION}), bronze_location
    )


def maintain_silver(
    spark: SparkSession,
    source: Feed,
    silver_location: str,
    rules: CleaningRules = CleaningRules(),
) -> StreamingQuery:
    """Incrementally update the silver layer so that it matches a full rebuild from all catalog rows so far.

    Each micro-batch inserts, replaces or deletes by hash. Conflicts are resolved against the stored entries, so the
    stream is stateless.
    """
    catalog_df = source.read(spark, CATALOG)
    return source.for_each_batch(
        catalog_df, lambda batch_df: append_to_silver(batch_df, silver_location, rules)
    )
