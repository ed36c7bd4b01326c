"""Deterministic class capping, sampling, splitting and batching. ``key_cols`` must uniquely identify a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.functions.draws import uniform
from overpaint.operators.joins import lookup_join
from overpaint.operators.ranking import with_position, with_random_position
from overpaint.settings import DEFAULT_SEED, SplitShares


def mark_capped(
    df: DataFrame,
    class_col: str,
    key_cols: Sequence[str],
    cap: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the class size as ``group_rows``, and a ``kept`` flag set for at most ``cap`` random rows per class."""
    shuffled_df = with_random_position(df, [class_col], key_cols, seed, "cap")
    return shuffled_df.selectExpr("* except (position)", f"position < {cap} as kept")


def cap_per_class(
    df: DataFrame,
    class_col: str,
    key_cols: Sequence[str],
    cap: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the rows that :func:`mark_capped` flags as ``kept``, without sorting each class in full."""
    return with_random_position(df, [class_col], key_cols, seed, "cap", first=cap).drop(
        "position", "group_rows"
    )


def mark_sampled(
    df: DataFrame,
    class_col: str,
    key_cols: Sequence[str],
    fractions_df: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the class's ``fraction`` from ``fractions_df`` (0 if missing) and a Bernoulli ``sampled`` flag."""
    fraction = F.expr("coalesce(fraction, 0D)")
    return lookup_join(df, fractions_df, [class_col]).withColumns(
        {"fraction": fraction, "sampled": uniform(seed, "sample", *key_cols) < fraction}
    )


def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    shares: SplitShares = SplitShares(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a random ``split`` independently. This needs no shuffle and is stable as the table grows."""
    train_share, val_share = shares.exact()
    random_value = uniform(seed, "split", *key_cols)
    return df.withColumn(
        "split",
        F.when(random_value < float(train_share), "train")
        .when(random_value < float(train_share + val_share), "val")
        .otherwise("test"),
    )


def with_stratified_split(
    df: DataFrame,
    class_col: str,
    key_cols: Sequence[str],
    shares: SplitShares = SplitShares(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``group_rows`` and a stratified ``split`` with exact sizes per class.

    The train size is a share of the class and the validation size a share of the remainder, both rounded down.
    """
    train_share, val_share = shares.exact()
    relative_val_share = val_share / (1 - train_share) if train_share < 1 else val_share
    train_rows = f"(group_rows * {train_share.numerator} div {train_share.denominator})"
    val_rows = f"((group_rows - {train_rows}) * {relative_val_share.numerator} div {relative_val_share.denominator})"
    return with_random_position(
        df, [class_col], key_cols, seed, "exact split"
    ).selectExpr(
        "* except (position)",
        f"""case when position < {train_rows} then 'train'
                 when position < {train_rows} + {val_rows} then 'val'
                 else 'test' end as split""",
    )


def assign_batches(
    pairs_df: DataFrame, epochs: int, batch_size: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each pair to a batch per epoch. Train is reshuffled every epoch; other splits are ordered by ID."""
    epoch_expr = f"explode(sequence(1, {epochs})) as epoch"
    ids_df = pairs_df.select("id", "split")
    train_df = ids_df.filter("split = 'train'").selectExpr("*", epoch_expr)
    shuffled_df = with_random_position(
        train_df, ["epoch"], ["epoch", "id"], seed, "batches"
    )
    ordered_df = with_position(
        ids_df.filter("split != 'train'"), ["split"], ["id"]
    ).selectExpr("*", epoch_expr)
    return shuffled_df.unionByName(ordered_df).selectExpr(
        "id",
        "epoch",
        "split",
        "group_rows as split_rows",
        "position as ordinal",
        f"position div {batch_size} as batch_no",
        f"int(least({batch_size}, group_rows - position div {batch_size} * {batch_size})) as batch_rows",
    )
