"""Top-N selection and row numbering per group, for groups of any size.

A plain ``row_number`` window sends a whole group to one task. Here each group is split into ordered buckets,
which are numbered in parallel and offset by the row count of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overpaint.functions.draws import uniform
from overpaint.runtime import fits_broadcast, materialize, shuffle_partitions

_BUCKETS_PER_PARTITION = 8

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a skewed group sends at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def with_random_position(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    seed: int,
    salt: str,
    *,
    first: int | None = None,
) -> DataFrame:
    """Add ``position``, the 0-based row index in a deterministic random ordering of its group, and ``group_rows``.

    ``key_cols`` must uniquely identify a row. If ``first`` is set, at most that many rows per group are returned, and
    buckets that start past the limit are never sorted.
    """
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    randomized_df = df.withColumn("_draw", uniform(seed, salt, *key_cols))
    # A nullable join key would push a filter into only one side of the self-join, preventing shuffle reuse.
    bucketed_df = randomized_df.selectExpr(
        "*", f"coalesce(int(_draw * {num_buckets}), 0) as _bucket"
    )
    return _assign_bucketed_positions(
        bucketed_df, group_cols, ["_draw", *key_cols], first
    ).drop("_draw")


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``position``, the 0-based row index within its group, and ``group_rows``. ``order_by`` must have no ties."""
    # Range boundaries are sampled, so materialize the buckets to keep counting and numbering consistent.
    bucketed_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_bucket", F.spark_partition_id()
        )
    )
    return _assign_bucketed_positions(bucketed_df, group_cols, order_by)


def with_label_position(
    labels_df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``position`` to a table of distinct labels, using a single window if it is small enough to broadcast."""
    if fits_broadcast(labels_df):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return labels_df.withColumn("position", row_number.cast("long") - 1)
    return with_position(labels_df, group_cols, order_by).drop("group_rows")


def _assign_bucketed_positions(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    first: int | None = None,
) -> DataFrame:
    # A struct key makes the join null-safe and lets it share one shuffle with the window below.
    keyed_df = bucketed_df.withColumn("_group", F.struct(*group_cols))
    offsets_df = (
        keyed_df.groupBy("_group", "_bucket")
        .count()
        .selectExpr(
            "_group",
            "_bucket",
            "sum(count) over (partition by _group order by _bucket) - count as _before",
            "sum(count) over (partition by _group) as group_rows",
        )
    )
    if first is not None:
        offsets_df = offsets_df.filter(f"_before < {first}")
    row_number = F.row_number().over(
        Window.partitionBy("_group", "_bucket").orderBy(*order_by)
    )
    numbered_df = keyed_df.join(offsets_df, ["_group", "_bucket"]).withColumn(
        "position", F.expr("_before - 1") + row_number
    )
    if first is not None:
        numbered_df = numbered_df.filter(f"position < {first}")
    return numbered_df.drop("_group", "_bucket", "_before")
