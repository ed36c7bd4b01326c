"""A many-to-one lookup join that handles key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.runtime import (
    broadcast_threshold,
    fits_broadcast,
    has_payload,
    is_payload,
    shuffle_partitions,
)

_ROWS_PER_SALT = 1000
_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` with a null-safe join. ``lookup`` must have one row per key.

    The lookup table is broadcast if its size (the measured ``table_bytes`` if given, otherwise an estimate) is within
    the session's broadcast threshold. Otherwise both sides are shuffled, and each hot key is salted across several
    tasks, with its lookup row replicated to each. Hot keys are counted in ``df``, or in ``keys_from`` if a cheaper
    upstream version of it is given. Streams must therefore be joined one micro-batch at a time.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    aliases = {key: f"_table_{key}" for key in on}
    join_condition = " and ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    can_broadcast = (
        fits_broadcast(lookup)
        if table_bytes is None
        else table_bytes <= broadcast_threshold(df.sparkSession)
    )
    if can_broadcast:
        return df.join(
            F.broadcast(lookup.withColumnsRenamed(aliases)), F.expr(join_condition), how
        ).drop(*aliases.values())

    salted_df, salted_lookup = _salt(
        df, lookup, on, df if keys_from is None else keys_from
    )
    salted_lookup = salted_lookup.withColumnsRenamed(aliases)
    if has_payload(lookup):
        salted_lookup = salted_lookup.hint("merge")
    joined = salted_df.join(
        salted_lookup, F.expr(f"{join_condition} and _salt = _table_salt"), how
    )
    return joined.drop("_salt", "_table_salt", *aliases.values())


def _salt(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], keys_from: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``df`` and replicate each lookup row for every salt of its key. Non-skewed keys use only salt 0."""
    key_hash = f"xxhash64({', '.join(on)})"
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    # The limit caps the broadcast size. Any key it excludes has less than a quarter of an average partition's rows.
    hot_keys = F.broadcast(
        keys_from.groupBy(F.expr(f"{key_hash} as _frequent"))
        .count()
        .filter(f"count > {_ROWS_PER_SALT}")
        .orderBy(F.desc("count"), "_frequent")
        .limit(max_salts)
        .selectExpr(
            "_frequent", f"least(ceil(count / {_ROWS_PER_SALT}), {max_salts}) as _salts"
        )
    )

    def with_salts(unsalted: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = unsalted.join(
            hot_keys, F.expr(f"{key_hash} = _frequent"), "left"
        )
        return with_salt_counts.selectExpr("*", salt_expr).drop("_frequent", "_salts")

    # The partition id spreads identical rows from different partitions; column values spread rows within a partition.
    non_payload_columns = (
        f"`{name}`" for name, dtype in df.dtypes if not is_payload(dtype)
    )
    hash_inputs = ["spark_partition_id()", *non_payload_columns]
    return (
        with_salts(
            df,
            f"if(_salts is null, 0L, pmod(xxhash64({', '.join(hash_inputs)}), _salts)) as _salt",
        ),
        with_salts(
            lookup, "explode(sequence(0L, coalesce(_salts, 1L) - 1)) as _table_salt"
        ),
    )
