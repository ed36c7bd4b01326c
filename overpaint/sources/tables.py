"""Read and write Parquet tables. Reads use explicit schemas to skip schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from overpaint import schemas

STANDARD_TABLES = {
    "artworks": schemas.CATALOG,
    "catalog_files": schemas.DELIVERIES,
    "released_works": schemas.GOLD,
    "artwork_images": schemas.PICTURE_STORE,
    "training_pairs": schemas.TRAINING_PAIRS,
    "scored_examples": schemas.SCORED_EXAMPLES,
    "run_metrics": schemas.RUN_METRICS,
    "uploads": schemas.UPLOADS,
    "chunk_writes": schemas.CHUNK_WRITES,
    "context_requests": schemas.CONTEXT_REQUESTS,
    "label_maps": schemas.VOCABULARIES,
    "model_weights": schemas.MODEL_WEIGHTS,
    "documents": schemas.DOCUMENTS,
}
# The standard tables store thumbnails, and their saved model takes square inputs with this side length.
THUMBNAIL_SIZE = 16


def get_table_location(data_dir: str, table_name: str) -> str:
    """Return the location of a standard table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def get_table_locations(data_dir: str, *table_names: str) -> list[str]:
    """Return :func:`get_table_location` for each table."""
    return [get_table_location(data_dir, table_name) for table_name in table_names]


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or directory."""
    return spark.read.schema(schema).parquet(location)


def write_parquet(df: DataFrame, location: str, *partition_by: str) -> None:
    """Overwrite the whole table, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(location, partitionBy=list(partition_by) or None)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_parquet(
        spark, get_table_location(data_dir, table_name), STANDARD_TABLES[table_name]
    )


def physical_row_id() -> Column:
    """Identify a Parquet row by file and row index. The ID distinguishes duplicate rows and is stable across scans."""
    return F.expr(
        "named_struct('file', xxhash64(_metadata.file_path), 'row', _metadata.row_index)"
    )
