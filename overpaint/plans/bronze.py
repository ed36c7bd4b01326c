"""Bronze layer: all raw records, unfiltered, with lineage columns and a data quality audit.

Audit output is written next to the layer in ``<bronze>_audit``: ``report.json``, row counts per style and subset in
``distributions`` and, for deliveries, the files that do not match the schema in ``schema_issues``.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.text import parse_strict_int, top_level_dir
from overpaint.operators import audit
from overpaint.operators.deliveries import (
    check_headers,
    get_current_deliveries,
    parse_delivery_lines,
    records,
)
from overpaint.plans import landing
from overpaint.plans.reports import log
from overpaint.runtime import cached, run_concurrently
from overpaint.schemas import (
    BRONZE,
    CATALOG,
    CATALOG_INTEGERS,
    CATALOG_REQUIRED,
    CATALOG_VERSION,
    DELIVERIES,
)
from overpaint.sources import exports, storage
from overpaint.sources.tables import read_parquet, write_parquet

SOURCE_DATASET = "art-catalog"


def audit_location(bronze_location: str) -> str:
    """Return the path of the audit directory, a sibling of the bronze layer."""
    return f"{bronze_location.rstrip('/')}_audit"


def read_deliveries(spark: SparkSession, raw_location: str) -> DataFrame:
    """Read the latest version of each file from a landing zone or directly from a deliveries table."""
    if landing.ledger_table(spark, raw_location).exists():
        return landing.read_landed(spark, raw_location).withColumn(
            "content", F.expr("string(content)")
        )
    return get_current_deliveries(read_parquet(spark, raw_location, DELIVERIES))


def ingest_deliveries(
    spark: SparkSession, raw_location: str, bronze_location: str
) -> DataFrame:
    """Overwrite the bronze table from delivered files (one record per line) and return it."""
    with cached(
        parse_delivery_lines(read_deliveries(spark, raw_location)).drop(
            "line_text", "fields"
        )
    ) as lines_df:

        def validate_schema() -> dict[str, Any]:
            issue_kinds = ("missing", "mistyped", "unexpected")
            observation = Observation()
            headers_df = check_headers(lines_df).observe(
                observation,
                F.expr("count_if(not schema_valid) = 0 as schema_valid"),
                F.expr("count(*) as files"),
                *(
                    F.expr(
                        f"count_if({kind}_columns != '') as files_with_{kind}_columns"
                    )
                    for kind in issue_kinds
                ),
            )
            issues_df = headers_df.filter(
                "not schema_valid or not in_order or unexpected_columns != ''"
            )
            exports.write_json(
                issues_df, f"{audit_location(bronze_location)}/schema_issues"
            )
            return observation.get

        return _audit_and_write(records(lines_df), validate_schema, bronze_location)


def ingest_csv(
    spark: SparkSession,
    raw_location: str,
    bronze_location: str,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Overwrite the bronze table from a single CSV export and return it. Multiline values are allowed by default."""
    raw_df = exports.read_catalog_text(spark, raw_location, one_record_per_line)
    type_error_flags = {
        f"bad_{name}": F.isnotnull(name) & F.isnull(parse_strict_int(name))
        for name in CATALOG_INTEGERS
    }
    with cached(
        raw_df.withColumns(
            type_error_flags
            | {name: parse_strict_int(name) for name in CATALOG_INTEGERS}
        )
    ) as parsed_df:

        def validate_schema() -> dict[str, Any]:
            header = exports.read_csv_header(spark, raw_location)
            type_errors = parsed_df.selectExpr(
                *(f"any(bad_{name}) as {name}" for name in CATALOG_INTEGERS)
            ).first()
            missing_cols = [name for name in CATALOG.names if name not in header]
            return {
                "schema_valid": not missing_cols and not any(type_errors),
                "missing_columns": missing_cols,
                "mistyped_columns": [
                    name for name in CATALOG_INTEGERS if type_errors[name]
                ],
                "unexpected_columns": [
                    name for name in header if name not in CATALOG.names
                ],
            }

        return _audit_and_write(
            parsed_df.selectExpr(*CATALOG.names), validate_schema, bronze_location
        )


def with_lineage(catalog_df: DataFrame, lineage: dict[str, str]) -> DataFrame:
    """Add each record's top-level directory as ``styles``, plus the run's constant lineage columns."""
    lineage_cols = {name: F.lit(value) for name, value in lineage.items()}
    return catalog_df.withColumns({"styles": top_level_dir("filename"), **lineage_cols})


def _audit_and_write(
    catalog_df: DataFrame,
    validate_schema: Callable[[], dict[str, Any]],
    bronze_location: str,
) -> DataFrame:
    spark = catalog_df.sparkSession
    audit_dir = audit_location(bronze_location)
    lineage = {
        "ingestion_timestamp": datetime.now(UTC).isoformat(),
        "source_dataset": SOURCE_DATASET,
        "schema_version": CATALOG_VERSION,
        "ingestion_id": uuid.uuid4().hex[:8],
    }
    # Observe totals and null counts upstream of the lineage columns during the write, which also populates the cache.
    totals, nulls = Observation(), Observation()
    observed_df = catalog_df.observe(totals, *audit.catalog_aggregates()).observe(
        nulls, *audit.null_count_aggregates(CATALOG.names)
    )
    write_parquet(with_lineage(observed_df, lineage), bronze_location)
    # The remaining metrics scan only a few columns of the stored catalog.
    stored_df = read_parquet(spark, bronze_location, CATALOG)
    validation, cardinality, _ = run_concurrently(
        spark,
        validate_schema,
        lambda: audit.catalog_cardinality(stored_df).first().asDict(),
        lambda: exports.write_json(
            audit.label_distributions(stored_df), f"{audit_dir}/distributions"
        ),
    )

    record_count = totals.get["record_count"]
    null_counts = {name: count for name, count in nulls.get.items() if count}
    violations = {
        name: count for name, count in null_counts.items() if name in CATALOG_REQUIRED
    }
    if violations or not validation["schema_valid"]:
        log.warning(
            "The raw catalog has faults. Schema: %s. Nulls in required columns: %s",
            validation,
            violations,
        )
    derived_metrics = {
        "duplicate_phash_count": record_count - cardinality["unique_phash_count"],
        "null_counts": null_counts,
    }
    report = lineage | {
        "record_count": record_count,
        "schema_validation": validation,
        "required_column_violations": violations,
        "data_quality": totals.get | cardinality | derived_metrics,
    }
    storage.write_json(spark, f"{audit_dir}/report.json", report)
    return read_parquet(spark, bronze_location, BRONZE)
