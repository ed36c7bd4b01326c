"""Landing zone: raw files stored under their original paths, and a ledger of every delivery received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.operators.deliveries import get_latest_per_path
from overpaint.plans.reports import log, publish_report
from overpaint.runtime import cached, run_concurrently, spread
from overpaint.schemas import DELIVERY_LEDGER
from overpaint.sources.files import read_files, write_files
from overpaint.sources.keyed_table import KeyedTable


def ledger_table(spark: SparkSession, raw_location: str) -> KeyedTable:
    """Return the ledger of all deliveries received, including superseded ones. Missing files have a null size."""
    return KeyedTable(spark, f"{raw_location}/ledger", DELIVERY_LEDGER, ["delivery_id"])


def land_files(deliveries_df: DataFrame, raw_location: str) -> None:
    """Write the latest version of each delivered file to the landing zone.

    Deliveries with null content are reported and skipped, and an older delivery never overwrites a newer landed
    version. The ledger is written last, so an interrupted run can be completed by rerunning it.
    """
    spark = deliveries_df.sparkSession
    ledger = ledger_table(spark, raw_location)
    sized_df = deliveries_df.withColumn(
        "size_bytes", F.expr("bigint(octet_length(content))")
    )
    with cached(sized_df.selectExpr(*DELIVERY_LEDGER.names)) as incoming_df:
        latest_ids_df = get_latest_per_path(
            incoming_df.unionByName(ledger.read()).filter("size_bytes is not null")
        ).select("delivery_id")
        pending_df = deliveries_df.join(
            latest_ids_df, "delivery_id", "left_semi"
        ).selectExpr("path", "binary(content) as content")
        written_df = write_files(spread(pending_df, "path"), f"{raw_location}/files")
        write_stats, delivery_stats = run_concurrently(
            spark,
            written_df.selectExpr(
                "count(*) as files_written",
                "coalesce(sum(size_bytes), 0) as bytes_written",
            ).first,
            incoming_df.selectExpr(
                "count(*) as deliveries",
                "count_if(size_bytes is null) as missing_files",
            ).first,
        )
        ledger.upsert(incoming_df)
    if delivery_stats.missing_files:
        log.warning(
            "Skipped %d deliveries without a file; %s lists them",
            delivery_stats.missing_files,
            ledger.location,
        )
    publish_report(
        spark, raw_location, "landing", delivery_stats.asDict() | write_stats.asDict()
    )


def read_landed(spark: SparkSession, raw_location: str) -> DataFrame:
    """Read each landed file's bytes with its delivery metadata and the number of deliveries it ``replaced``."""
    latest_df = (
        ledger_table(spark, raw_location)
        .read()
        .filter("size_bytes is not null")
        .groupBy("path")
        .agg(
            F.expr("max(struct(delivered_at, delivery_id, size_bytes)) as newest"),
            F.expr("count(*) - 1 as replaced"),
        )
        .select("path", "newest.*", "replaced")
    )
    # The ledger's size does not reflect the file sizes, so always repartition the paths across the whole cluster.
    return read_files(
        latest_df.repartition(spark.sparkContext.defaultParallelism, "path"),
        f"{raw_location}/files",
    )
