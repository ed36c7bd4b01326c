"""Catalog queries, from file ingestion through the bronze, silver and gold layers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from overpaint.operators import audit, cleaning, deliveries, labels, releases, sampling
from overpaint.plans import bronze, gold, landing, refresh, silver
from overpaint.runtime import scratch_location
from overpaint.schemas import SILVER
from overpaint.settings import GoldSettings
from overpaint.sources import exports
from overpaint.sources.tables import read_table, physical_row_id, get_table_location

_PREVIEW_ROWS = 5
_BRONZE_TABLE = "overpaint_bronze"
_SILVER_TABLE = "overpaint_silver"


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalog(read_table(spark, data_dir, "artworks"))


def _works_with_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_silver(spark, data_dir).select("phash", "filename", "style")


def _read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_deliveries_df = deliveries.get_current_deliveries(
        read_table(spark, data_dir, "catalog_files")
    )
    return deliveries.records(deliveries.parse_delivery_lines(latest_deliveries_df))


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered files in a raw zone, read them back, and return each file's metadata."""
    raw_location = scratch_location(spark, "raw")
    landing.land_files(read_table(spark, data_dir, "catalog_files"), raw_location)
    return landing.read_landed(spark, raw_location).selectExpr(
        "path",
        "delivery_id",
        "bigint(length(content)) as size_bytes",
        "sha2(content, 256) as sha256",
        "replaced",
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and integer columns against the catalog schema."""
    return deliveries.check_headers(
        deliveries.parse_delivery_lines(read_table(spark, data_dir, "catalog_files"))
    )


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered records that violate the catalog schema, so they can be fixed at the source."""
    return deliveries.find_malformed_records(
        deliveries.parse_delivery_lines(read_table(spark, data_dir, "catalog_files"))
    )


def unseen_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivered records that are not yet in the catalog."""
    return deliveries.find_new_rows(
        _read_delivered_records(spark, data_dir),
        read_table(spark, data_dir, "artworks"),
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the latest delivery of each file and ingest all records into a bronze layer."""
    return bronze.ingest_deliveries(
        spark,
        get_table_location(data_dir, "catalog_files"),
        scratch_location(spark, "bronze"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-row data quality report for the raw catalog and write it as JSON."""
    report_df = audit.build_quality_report(read_table(spark, data_dir, "artworks"))
    return exports.store_json(report_df, scratch_location(spark, "quality"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each catalog column that has any."""
    return audit.null_counts(read_table(spark, data_dir, "artworks"))


def ranked_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw catalog's styles and subsets by row count."""
    return audit.ranked_label_distributions(read_table(spark, data_dir, "artworks"))


def duplicate_hash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group of rows with the same hash, showing whether the duplicates have conflicting values."""
    return audit.find_duplicate_groups(read_table(spark, data_dir, "artworks"))


def approx_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw catalog per style with sketches, in one pass and without shuffling its rows."""
    return audit.approximate_profile(read_table(spark, data_dir, "artworks"))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalog and write it as a silver layer."""
    return silver.build_silver(
        spark,
        get_table_location(data_dir, "artworks"),
        scratch_location(spark, "silver"),
    )


def silver_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ``overpaint_bronze`` and ``overpaint_silver`` tables and return the validation counts."""
    tables_dir = scratch_location(spark, "tables")
    artworks_df = read_table(spark, data_dir, "artworks")
    artworks_df.write.saveAsTable(
        _BRONZE_TABLE, format="parquet", mode="overwrite", path=f"{tables_dir}/bronze"
    )
    counts = silver.refresh_silver_table(
        spark, _BRONZE_TABLE, _SILVER_TABLE, f"{tables_dir}/silver"
    )
    return spark.createDataFrame(pa.Table.from_pylist([counts]))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalog row excluded from silver, with its rejection reason."""
    return cleaning.get_rejected_rows(
        read_table(spark, data_dir, "artworks"), physical_row_id()
    )


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog's silver layer, merge the delivered records into it, and return the change feed."""
    silver_location = scratch_location(spark, "silver")
    silver.append_to_silver(read_table(spark, data_dir, "artworks"), silver_location)
    return silver.merge_into_silver(
        _read_delivered_records(spark, data_dir), silver_location
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five silver rows, ordered by filename."""
    return audit.preview(
        _build_silver(spark, data_dir), ["filename", "phash"], _PREVIEW_ROWS
    ).select("row_no", *SILVER.names)


def cap_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the silver rows that fall within the per-style row limit."""
    flagged_df = sampling.mark_capped(
        _works_with_style(spark, data_dir),
        "style",
        ["phash"],
        GoldSettings.max_per_style,
    )
    return flagged_df.withColumnRenamed("group_rows", "style_rows")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 80% of each style in the saved model's vocabulary, and mark all other rows as the remainder."""
    known_styles_df = read_table(spark, data_dir, "label_maps").filter("task = 'style'")
    fractions_df = known_styles_df.selectExpr(
        "label as style", "0.8D as fraction"
    ).distinct()
    return sampling.mark_sampled(
        _works_with_style(spark, data_dir), "style", ["phash"], fractions_df
    )


def exact_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all silver rows to an exact 80/10/10 split, stratified by style."""
    split_df = sampling.with_stratified_split(
        _works_with_style(spark, data_dir), "style", ["phash"]
    )
    return split_df.withColumnRenamed("group_rows", "style_rows")


def build_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign class indexes to the styles, genres and sufficiently frequent artists across all of silver."""
    return labels.build_vocabularies(_build_silver(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each silver row's labels as class indexes using the saved model's vocabularies."""
    encoded_df = labels.encode_labels_from_export(
        _build_silver(spark, data_dir), read_table(spark, data_dir, "label_maps")
    )
    return encoded_df.select(
        "phash", "filename", "style_idx", "artist_idx", "genre_idx"
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how rebuilding the vocabularies would change the class indexes that the saved model depends on."""
    return labels.vocabulary_drift(
        read_table(spark, data_dir, "label_maps"), build_vocabularies(spark, data_dir)
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog's silver layer, then build gold and its CSV release from it."""
    lake = refresh.Lake.at(scratch_location(spark, "lake"))
    _build_silver(spark, data_dir).write.parquet(lake.silver)
    return gold.build_gold(spark, lake.silver, lake.gold)


def publish_gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the released works and their vocabularies as CSV, then read them back as downstream jobs do."""
    location = scratch_location(spark, "labels")
    works_df = read_table(spark, data_dir, "released_works")
    vocabularies_df = read_table(spark, data_dir, "label_maps")
    exports.write_labels(works_df, vocabularies_df, location)
    return gold.load_release(spark, location).selectExpr(
        *("filename", "artist", "description", "split"),
        *("style_idx", "artist_idx", "genre_idx"),
        *("style_label", "artist_label", "genre_label"),
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the release's split sizes, artist coverage and distinct label counts, per style and in total."""
    return releases.split_balance(read_table(spark, data_dir, "released_works"))


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every artist in the release."""
    works_df = read_table(spark, data_dir, "released_works")
    vocabularies_df = read_table(spark, data_dir, "label_maps")
    return releases.artist_profiles(works_df, vocabularies_df)


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog pipeline from raw CSV to gold and return the row counts per style at each step."""
    lake = refresh.Lake.at(scratch_location(spark, "lake"))
    refresh.refresh_catalog(spark, get_table_location(data_dir, "artworks"), lake)
    return refresh.build_style_funnel(spark, lake)
