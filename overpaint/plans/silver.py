"""The silver layer: one cleaned row per image hash, maintained by full rebuilds or incremental merges."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from overpaint.operators import audit, cleaning
from overpaint.operators.ranking import first_per_group
from overpaint.plans.reports import log, publish_report
from overpaint.runtime import cached, materialize, run_concurrently
from overpaint.schemas import CATALOG, LABEL_COLUMNS, SILVER, SILVER_ENTRIES
from overpaint.settings import CleaningRules
from overpaint.sources import storage
from overpaint.sources.keyed_table import KeyedTable
from overpaint.sources.tables import read_parquet, write_parquet


def build_silver(
    spark: SparkSession,
    bronze_location: str,
    silver_location: str,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Overwrite silver with the cleaned bronze data, report the row count after each step, and return silver."""

    def write_silver(silver_df: DataFrame) -> DataFrame:
        write_parquet(silver_df, silver_location)
        return read_parquet(spark, silver_location, SILVER)

    metrics = _clean_and_count(
        read_parquet(spark, bronze_location, CATALOG), write_silver, rules
    )
    publish_report(spark, silver_location, "silver", metrics)
    return read_parquet(spark, silver_location, SILVER)


def refresh_silver_table(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    silver_location: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> dict[str, int]:
    """Rebuild ``silver_table`` from ``bronze_table`` and return the counts for each step.

    If ``silver_location`` is given, the table is created as an external table at that location.
    """
    bronze_df = spark.table(bronze_table)
    schema_diff = audit.diff_schemas(bronze_df.schema, CATALOG)
    if schema_diff["missing_columns"] or schema_diff["mistyped_columns"]:
        raise ValueError(f"{bronze_table} does not hold a catalog: {schema_diff}")

    def write_silver(silver_df: DataFrame) -> DataFrame:
        options = {"path": silver_location} if silver_location else {}
        silver_df.write.saveAsTable(
            silver_table, format="parquet", mode="overwrite", **options
        )
        return spark.table(silver_table)

    metrics = _clean_and_count(
        bronze_df.selectExpr(*CATALOG.names), write_silver, rules
    )
    log.info("%s: %s", silver_table, metrics)
    return metrics


def _clean_and_count(
    bronze_df: DataFrame,
    write_silver: Callable[[DataFrame], DataFrame],
    rules: CleaningRules,
) -> dict[str, int]:
    # Observe the count in the write stage, where Spark counts each task once even if it is retried.
    dedup_observation = Observation()
    deduplicated_df = cleaning.deduplicate_by_hash(bronze_df, rules).observe(
        dedup_observation, F.expr("count(*) as deduplicated_rows")
    )
    silver_df = write_silver(cleaning.to_silver_rows(deduplicated_df, rules))
    label_cols = {f"{task}s": F.col(column) for task, column in LABEL_COLUMNS.items()}
    eligible_count = F.count_if(cleaning.is_eligible(rules)).alias("certain_rows")
    bronze_counts, silver_count, distinct_counts = run_concurrently(
        bronze_df.sparkSession,
        bronze_df.agg(F.expr("count(*) as bronze_rows"), eligible_count).first,
        silver_df.count,
        audit.distinct_counts(silver_df, label_cols).first,
    )
    return (
        bronze_counts.asDict()
        | dedup_observation.get
        | {"silver_rows": silver_count}
        | distinct_counts.asDict()
    )


def incremental_silver_table(spark: SparkSession, silver_location: str) -> KeyedTable:
    """Return the incremental silver table, which has one entry per hash and keeps deleted rows as tombstones."""
    return KeyedTable(
        spark, silver_location, SILVER_ENTRIES, ["phash"], cleaning.entry_precedence()
    )


def read_silver(spark: SparkSession, silver_location: str) -> DataFrame:
    """Read the current rows of a silver layer, whether fully rebuilt or incremental."""
    table = incremental_silver_table(spark, silver_location)
    if table.exists():
        return table.read().filter("not deleted").selectExpr(*SILVER.names)
    return read_parquet(spark, silver_location, SILVER)


def _open_for_merging(spark: SparkSession, silver_location: str) -> KeyedTable:
    if storage.exists(spark, f"{silver_location}/_SUCCESS"):
        raise ValueError(
            f"{silver_location} is a rebuilt silver layer, which has forgotten the survivors that it dropped; "
            "start an incremental one from bronze and merge into that"
        )
    return incremental_silver_table(spark, silver_location)


def append_to_silver(
    catalog_df: DataFrame, silver_location: str, rules: CleaningRules = CleaningRules()
) -> None:
    """Create or upsert into an incremental silver layer without reading it. The result matches a full rebuild."""
    _open_for_merging(catalog_df.sparkSession, silver_location).upsert(
        cleaning.build_silver_entries(catalog_df, rules)
    )


def merge_into_silver(
    catalog_df: DataFrame, silver_location: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Like :func:`append_to_silver`, but return a change feed of the resulting inserts, updates and deletes.

    All changes are applied in a single write, so an interrupted merge leaves the layer unchanged.
    """
    table = _open_for_merging(catalog_df.sparkSession, silver_location)
    with cached(
        first_per_group(
            cleaning.build_silver_entries(catalog_df, rules),
            table.key,
            table.precedence,
        )
    ) as incoming_df:
        upserts_df = materialize(
            cleaning.find_upserts(incoming_df, table.read_matching(incoming_df))
        )
    table.upsert(upserts_df.select("new.*"))
    return cleaning.build_change_feed(upserts_df)
