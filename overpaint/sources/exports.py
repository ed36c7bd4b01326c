"""Text formats for exchanging data between the lake and external tools: catalog and label CSVs, and JSON manifests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from overpaint.functions.text import split_csv_line
from overpaint.runtime import run_concurrently
from overpaint.schemas import CATALOG, CLASS_TASKS, GOLD, MANIFEST
from overpaint.sources import storage

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so cap the size of the file that a single task has to read.
_CSV_RECORDS_PER_FILE = 500_000
# A separator of two Unicode noncharacters, so that Spark's reader drops each file's header without splitting lines.
_NO_SEPARATOR = "\ufffe\uffff"


def write_csv(frame: DataFrame, location: str) -> None:
    """Overwrite a directory with CSV files, including headers. Nulls and empty strings become indistinguishable."""
    frame.write.mode("overwrite").options(
        **_CSV_DIALECT, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    ).csv(location)


def read_csv(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with headers, mapping fields to ``schema`` by position. Empty fields are read as null."""
    return spark.read.schema(schema).options(**_CSV_DIALECT).csv(location)


def read_csv_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the first file of a CSV export."""
    return spark.read.options(**_CSV_DIALECT).csv(location).columns


def read_catalog_text(
    spark: SparkSession, location: str, one_record_per_line: bool = False
) -> DataFrame:
    """Read a CSV catalog with all nine columns as strings, so that invalid integers can be counted.

    A file that may contain multiline values is read by a single task. With ``one_record_per_line``, a large file is
    split across tasks, and an unmatched quote cannot corrupt subsequent records.
    """
    if not one_record_per_line:
        return read_csv(
            spark,
            location,
            StructType([StructField(name, StringType()) for name in CATALOG.names]),
        )
    lines_df = spark.read.csv(
        location, "line string", sep=_NO_SEPARATOR, quote="", header=True
    )
    field_exprs = (
        f"nullif(get(fields, {index}), '') as {name}"
        for index, name in enumerate(CATALOG.names)
    )
    return lines_df.select(split_csv_line("line").alias("fields")).selectExpr(
        *field_exprs
    )


def write_labels(gold: DataFrame, vocabularies: DataFrame, location: str) -> None:
    """Publish a release as four CSV datasets: the artworks and one vocabulary per classification task."""
    exports = {"works": gold.selectExpr(*GOLD.names)}
    for task in CLASS_TASKS:
        vocabulary_df = vocabularies.filter(f"task = '{task}'")
        exports[f"{task}_vocabulary"] = vocabulary_df.selectExpr(
            f"label as {task}", f"idx as {task}_idx"
        )
    run_concurrently(
        gold.sparkSession,
        *(partial(write_csv, df, f"{location}/{name}") for name, df in exports.items()),
    )


def read_published_works(spark: SparkSession, location: str) -> DataFrame:
    """Read the artworks written by :func:`write_labels`, replacing null strings with empty strings."""
    return read_csv(spark, f"{location}/works", GOLD).fillna("")


def read_published_vocabularies(spark: SparkSession, location: str) -> DataFrame:
    """Read the vocabularies written by :func:`write_labels` as (task, idx, label). Null labels become empty strings."""
    vocabulary_dfs = (
        read_csv(
            spark, f"{location}/{task}_vocabulary", f"{task} string, {task}_idx int"
        ).selectExpr(
            f"'{task}' as task", f"{task}_idx as idx", f"coalesce({task}, '') as label"
        )
        for task in CLASS_TASKS
    )
    return reduce(DataFrame.unionByName, vocabulary_dfs)


def write_json(frame: DataFrame, location: str) -> None:
    """Overwrite a directory with JSON Lines files. Null fields are included, so every record has the same keys."""
    frame.write.mode("overwrite").json(location, ignoreNullFields=False)


def read_json(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType | str,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON with an explicit schema. A malformed record fails the job instead of producing a row of nulls."""
    return spark.read.schema(schema).json(
        location, multiLine=multi_line, mode="FAILFAST"
    )


def store_json(frame: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as JSON Lines and read it back."""
    write_json(frame, location)
    return read_json(frame.sparkSession, location, frame.schema)


def write_manifest(pairs: DataFrame, location: str) -> None:
    """Write the thirteen manifest fields of each pair as JSON Lines."""
    write_json(pairs.selectExpr(*MANIFEST.names), location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a pair manifest from JSON Lines or a single JSON array file. Only JSON Lines is read in parallel."""
    is_array = storage.is_file(spark, location) and storage.read_bytes(
        spark, location, 4096
    ).lstrip().startswith(b"[")
    return read_json(spark, location, MANIFEST, multi_line=is_array)
