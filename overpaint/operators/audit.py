"""Data quality metrics for a raw catalog. They report problems without modifying or rejecting rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from overpaint.functions.text import top_level_dir
from overpaint.operators.cleaning import has_valid_size
from overpaint.operators.joins import lookup_join
from overpaint.operators.ranking import with_label_position
from overpaint.schemas import CATALOG_REQUIRED
from overpaint.settings import CleaningRules

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILES = (1, 50, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_SIZE_AGGREGATES = {
    f"{name}_{axis}": template.format(axis)
    for axis in ("width", "height")
    for name, template in (
        ("min", "min({})"),
        ("max", "max({})"),
        ("avg", "int(round(avg({})))"),
    )
}


def diff_schemas(actual: StructType, expected: StructType) -> dict[str, list[str]]:
    """Return a stored table's missing, mistyped and unexpected columns, ignoring column order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return {
        "missing_columns": [
            name for name in expected_types if name not in actual_types
        ],
        "mistyped_columns": [
            name
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ],
        "unexpected_columns": [
            name for name in actual_types if name not in expected_types
        ],
    }


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, nulls last, with a one-based ``row_no``."""
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    return (
        df.orderBy(*sort_keys)
        .limit(num_rows)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def null_count_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build a null count aggregate for each column, aliased to that column's name."""
    return [F.expr(f"count_if(`{name}` is null) as `{name}`") for name in columns]


def null_counts(
    df: DataFrame, required_columns: Sequence[str] = CATALOG_REQUIRED
) -> DataFrame:
    """Return one row per column that contains nulls, with its null count and whether the column is required."""
    return (
        df.select(null_count_aggregates(df.columns))
        .unpivot([], df.columns, "column_name", "null_rows")
        .filter("null_rows > 0")
        .withColumn("required", F.col("column_name").isin(*required_columns))
    )


def _unpivot_dimensions(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Unpivot string columns into (dimension, label) rows so that they can all be aggregated in one shuffle."""
    dimensions_df = df.select(
        *(column.alias(name) for name, column in dimensions.items())
    )
    return dimensions_df.unpivot([], list(dimensions), "dimension", "label")


def distinct_counts(
    df: DataFrame, dimensions: Mapping[str, Column], skip_null: Sequence[str] = ()
) -> DataFrame:
    """Return one row of distinct counts per string dimension. Null counts as a value except in ``skip_null`` dimensions."""
    count_exprs = (
        f"count_if(dimension = '{name}'{' and label is not null' if name in skip_null else ''}) as {name}"
        for name in dimensions
    )
    return _unpivot_dimensions(df, dimensions).distinct().selectExpr(*count_exprs)


def label_distributions(catalog_df: DataFrame) -> DataFrame:
    """Count rows per style and per subset."""
    labels_df = _unpivot_dimensions(
        catalog_df, {"style": top_level_dir("filename"), "subset": F.col("subset")}
    )
    return labels_df.groupBy("dimension", "label").agg(F.expr("count(*) as row_count"))


def ranked_label_distributions(catalog_df: DataFrame) -> DataFrame:
    """Return :func:`label_distributions` with labels ranked by descending row count, breaking ties by label."""
    ranked_df = with_label_position(
        label_distributions(catalog_df), ["dimension"], [F.desc("row_count"), "label"]
    )
    return ranked_df.selectExpr(
        "dimension", "label", "row_count", "position + 1 as size_rank"
    )


def catalog_aggregates() -> list[Column]:
    """Return the :func:`build_quality_report` aggregates that need no shuffle and so can be observed during a write."""
    size_exprs = (f"{expr} as {name}" for name, expr in _SIZE_AGGREGATES.items())
    return list(
        map(
            F.expr,
            [
                "count(*) as record_count",
                *size_exprs,
                "count_if(genre_count > 1) as multi_genre_entries",
            ],
        )
    )


def catalog_cardinality(catalog_df: DataFrame) -> DataFrame:
    """Return one row with the distinct counts for :func:`build_quality_report`."""
    dimensions = {
        "unique_phash_count": F.col("phash"),
        "unique_artists": F.col("artist"),
        "unique_styles": top_level_dir("filename"),
        "unique_genre_strings": F.col("genre"),
    }
    return distinct_counts(catalog_df, dimensions, ["unique_artists"])


def build_quality_report(catalog_df: DataFrame) -> DataFrame:
    """Build a one-row summary of a catalog's row count, duplicate hashes, image sizes and label cardinality."""
    # The two branches read different columns, and distinct values are shuffled without the other aggregation buffers.
    metrics_df = catalog_df.select(catalog_aggregates()).unionByName(
        catalog_cardinality(catalog_df), allowMissingColumns=True
    )
    return metrics_df.selectExpr(
        *(f"max({name}) as {name}" for name in metrics_df.columns)
    ).selectExpr(
        "record_count",
        "unique_phash_count",
        "record_count - unique_phash_count as duplicate_phash_count",
        *_SIZE_AGGREGATES,
        "unique_artists",
        "unique_styles",
        "unique_genre_strings",
        "multi_genre_entries",
    )


def find_duplicate_groups(
    catalog_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return one row per duplicated hash, with counts that show how its rows differ."""
    # Most hashes are unique. Filtering to duplicates first keeps the unique ones out of the expensive distinct counts.
    duplicate_hashes_df = (
        catalog_df.groupBy("phash").count().filter("count > 1").select("phash")
    )
    entries_df = catalog_df.select(
        "phash", "filename", "artist", has_valid_size(rules).alias("good_size")
    )
    return (
        lookup_join(entries_df, duplicate_hashes_df, ["phash"], "inner")
        .withColumn("style", top_level_dir("filename"))
        .groupBy("phash")
        .agg(
            F.expr("count(*) as row_count"),
            *(
                F.expr(f"count(distinct {name}) as {name}s")
                for name in ("filename", "artist", "style")
            ),
            F.expr("min(distinct filename) as first_filename"),
            F.expr("count_if(good_size) as good_size_rows"),
        )
    )


def approximate_profile(catalog_df: DataFrame) -> DataFrame:
    """Profile per style and overall: exact row counts, and approximate distinct artists, hashes and size percentiles."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in _PERCENTILES)

    def approx_distinct_sql(name: str) -> str:
        # The HLL sketch ignores empty strings, so hash the values first.
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({name}, xxhash64({name}), null), {_SKETCH_BITS}))"

    aggregates = [
        F.expr("count_if(present) as row_count"),
        F.expr(f"{approx_distinct_sql('artist')} as artists"),
        F.expr(f"{approx_distinct_sql('phash')} as hashes"),
        F.expr(
            f"percentile_approx(width, array({quantiles_sql}), {_PERCENTILE_ACCURACY}) as width"
        ),
        F.expr(
            f"percentile_approx(height, array({quantiles_sql}), {_PERCENTILE_ACCURACY}) as height"
        ),
    ]
    entries_df = catalog_df.select(
        top_level_dir("filename").alias("style"), "artist", "phash", "width", "height"
    )
    return rollup_by_style(entries_df, aggregates).selectExpr(
        "* except (width, height)",
        *(
            f"{axis}[{i}] as {axis}_p{p:02d}"
            for axis in ("width", "height")
            for i, p in enumerate(_PERCENTILES)
        ),
    )


def rollup_by_style(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate per style and overall, flagging the grand total row with ``is_total``.

    A rollup of an empty input has no total row, so a placeholder row is added to the total group. Aggregates should
    count only rows where ``present`` is true; the placeholder is null in every other column.
    """
    stack_expr = "stack(2, false, style, true, null) as (is_total, style)"
    stacked_df = df.selectExpr("* except (style)", "true as present", stack_expr)
    placeholder_df = df.sparkSession.sql("select true as is_total, false as present")
    return (
        stacked_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("is_total", "style")
        .agg(*aggregates)
    )
