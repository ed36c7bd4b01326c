"""Training pairs: two works from the same split, one overlaid on the other. Pixels are joined after sampling keys."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.functions import pixels
from overpaint.functions.arrow import to_numpy
from overpaint.functions.draws import row_seed, uniform
from overpaint.functions.pictures import is_valid_image
from overpaint.operators.batches import map_batches
from overpaint.operators.joins import lookup_join
from overpaint.operators.pictures import center_crops
from overpaint.operators.ranking import with_random_position
from overpaint.runtime import broadcast_threshold, materialize_with_metrics
from overpaint.schemas import CLASS_TASKS, MANIFEST, SPLITS
from overpaint.settings import (
    DEFAULT_SEED,
    BlendSettings,
    SplitShares,
    SynthesisSettings,
)

SIDES = ("top", "hidden")
_CLASS_INDEX_COLUMNS = tuple(f"{task}_idx" for task in CLASS_TASKS)
_BYTES_PER_TASK = 128 << 20


def class_targets() -> list[Column]:
    """Return a pair's target columns: the top image's classes and whether there is a hidden image."""
    target_cols = [F.expr(f"top_{task}_idx as {task}_target") for task in CLASS_TASKS]
    return [*target_cols, F.expr("int(hidden_source is not null) as hidden_target")]


def file_paths() -> list[Column]:
    """Return the relative paths of a pair's composite and mask in an exported training set."""
    return [
        F.expr("split || '/composite/' || filename as composite_path"),
        F.expr("split || '/mask/' || mask as mask_path"),
    ]


def pair_count(works_df: DataFrame, settings: SynthesisSettings) -> int:
    """Return the number of pairs to sample: ``settings.pairs`` if set, otherwise ``pairs_per_work`` for each work."""
    return (
        settings.pairs
        if settings.pairs is not None
        else settings.pairs_per_work * works_df.count()
    )


def get_split_id_ranges(num_pairs: int, shares: SplitShares) -> dict[str, range]:
    """Return each split's pair ID range. Train and validation sizes are rounded down; test gets the remainder."""
    num_train, num_val = (int(num_pairs * share) for share in shares.exact())
    return dict(
        zip(
            SPLITS,
            (
                range(num_train),
                range(num_train, num_train + num_val),
                range(num_train + num_val, num_pairs),
            ),
        )
    )


def picture_coverage(
    works_df: DataFrame, images_df: DataFrame, settings: SynthesisSettings
) -> DataFrame:
    """Report readable, corrupt and missing image counts and the pair budget per split, including empty splits."""
    image_status_df = images_df.select(
        F.expr("path as filename"), is_valid_image("image").alias("whole")
    )
    joined_df = lookup_join(
        works_df.filter(f"split in {SPLITS}").select("split", "filename"),
        image_status_df,
        ["filename"],
    )
    id_ranges = get_split_id_ranges(pair_count(works_df, settings), settings.shares)
    values_sql = ", ".join(
        f"('{split}', {len(ids)}L, {ids.start}L)" for split, ids in id_ranges.items()
    )
    splits_df = works_df.sparkSession.sql(
        f"values {values_sql} as budgets(split, pair_budget, first_id)"
    )
    return (
        joined_df.unionByName(splits_df, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            F.expr("count(filename) as works"),
            F.expr("count_if(whole) as readable"),
            F.expr("count_if(not whole) as damaged"),
            F.expr("count(filename) - count(whole) as missing"),
            F.expr("count_if(whole) >= 2 as can_pair"),
            F.expr("max(pair_budget) as pair_budget"),
            F.expr("max(first_id) as first_id"),
        )
    )


@dataclass(frozen=True)
class SamplingPool:
    """Works to sample pairs from, numbered consecutively per split, with row counts and total size in bytes."""

    works: DataFrame
    sizes: Mapping[str, int]
    total_bytes: int


def build_sampling_pool(
    works_df: DataFrame,
    valid_images_df: DataFrame,
    seed: int,
    valid_images_bytes: int | None = None,
) -> SamplingPool:
    """Build a pool of works whose filename matches a ``path`` in ``valid_images_df``, keeping ``pixels`` if present.

    Raises ``ValueError`` if any split has fewer than two such works.
    """
    candidates_df = works_df.filter(f"split in {SPLITS}").select(
        "split", "phash", "filename", *_CLASS_INDEX_COLUMNS
    )
    lookup_df = valid_images_df.withColumnRenamed("path", "filename")
    matched_df = lookup_join(
        candidates_df, lookup_df, ["filename"], "inner", table_bytes=valid_images_bytes
    )
    numbered_df = with_random_position(
        matched_df,
        ["split"],
        ["phash", "filename", *_CLASS_INDEX_COLUMNS],
        seed,
        "pool",
    )
    count_exprs = (f"count_if(split = '{split}') as {split}" for split in SPLITS)
    materialized_df, sizes = materialize_with_metrics(
        numbered_df.drop("phash", "group_rows"), *count_exprs
    )
    total_bytes = sizes.pop("total_bytes")
    if min(sizes.values()) < 2:
        raise ValueError(
            f"Every split needs two works with a readable picture, but they have {sizes}"
        )
    return SamplingPool(materialized_df, sizes, total_bytes)


def sample_from_pool(
    pool: SamplingPool, num_pairs: int, settings: SynthesisSettings
) -> DataFrame:
    """Sample independent pairs, returning manifest columns, the unrounded alpha as ``opacity``, and any pool pixels.

    Each pair samples two distinct positions in its split's pool, so the keys of both joins are evenly distributed.
    """
    spark = pool.works.sparkSession
    seed = settings.seed
    id_ranges = get_split_id_ranges(num_pairs, settings.shares)

    def case_by_split(values: Mapping[str, str]) -> Column:
        branches = (
            f"when id < {id_ranges[split].stop} then {values[split]}"
            for split in SPLITS
        )
        return F.expr(f"case {' '.join(branches)} end")

    bytes_per_pair = 2 * pool.total_bytes // sum(pool.sizes.values())
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_pairs * bytes_per_pair // _BYTES_PER_TASK,
    )
    pairs_df = (
        spark.range(0, num_pairs, numPartitions=num_partitions)
        .select(
            "id",
            case_by_split({split: f"'{split}'" for split in SPLITS}).alias("split"),
            case_by_split(
                {split: f"{size}L" for split, size in pool.sizes.items()}
            ).alias("works"),
            *(
                uniform(seed, f"pair {side}", "id").alias(f"{side}_draw")
                for side in SIDES
            ),
            uniform(
                seed,
                "pair opacity",
                "id",
                low=settings.alpha_min,
                high=settings.alpha_max,
            ).alias("opacity"),
        )
        .selectExpr("*", "floor(top_draw * works) as top_position")
        .selectExpr(
            "*",
            "pmod(top_position + 1 + floor(hidden_draw * (works - 1)), works) as hidden_position",
        )
    )
    works_df = pool.works.withColumnRenamed("filename", "source")
    join_strategy = (
        "broadcast" if pool.total_bytes <= broadcast_threshold(spark) else "merge"
    )
    for side in SIDES:
        side_df = works_df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in works_df.columns if name != "split"}
        )
        pairs_df = pairs_df.join(
            side_df.hint(join_strategy), ["split", f"{side}_position"]
        )
    manifest_df = pairs_df.selectExpr(
        "*",
        "format_string('%06d.jpg', id) as filename",
        "format_string('%06d.png', id) as mask",
        "rint(opacity * 10000) / 10000 as alpha",
    )
    return manifest_df.selectExpr(
        *MANIFEST.names,
        "opacity",
        *(name for name in manifest_df.columns if name.endswith("_pixels")),
    )


def materialize_source_crops(
    images_df: DataFrame, paths_df: DataFrame, crop_size: int
) -> tuple[DataFrame, int]:
    """Return center crops of the readable images listed in ``paths_df``, and their total size in bytes.

    The crops are materialized so that each image is resized only once, however often it is used.
    """
    sources_df = images_df.join(paths_df.distinct(), "path", "left_semi")
    crops_df, metrics = materialize_with_metrics(
        center_crops(sources_df, crop_size).select("path", "pixels")
    )
    return crops_df, metrics["total_bytes"]


def join_sources(
    pairs_df: DataFrame,
    sources_df: DataFrame,
    value_col: str,
    how: str,
    table_bytes: int | None = None,
) -> DataFrame:
    """Replace both source names with ``<side>_<value_col>`` from ``sources_df``, which has one row per ``path``."""
    joined_df = pairs_df
    for side in SIDES:
        join_key = f"{side}_source"
        lookup_df = sources_df.selectExpr(
            f"path as {join_key}", f"{value_col} as {side}_{value_col}"
        )
        joined_df = lookup_join(
            joined_df,
            lookup_df,
            [join_key],
            how,
            keys_from=pairs_df,
            table_bytes=table_bytes,
        ).drop(join_key)
    return joined_df


def render_composites(
    pairs_df: DataFrame,
    crop_size: int,
    blend_settings: BlendSettings,
    seed: int = DEFAULT_SEED,
    *,
    keep_sources: bool = True,
) -> DataFrame:
    """Add ``composite_pixels`` and ``mask_pixels`` to pairs that have both source crops and an ``opacity``."""

    def render_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        crops = (
            to_numpy(batch[f"{name}_pixels"]).reshape(-1, crop_size, crop_size, 3)
            for name in SIDES
        )
        top, hidden = (crop.transpose(0, 3, 1, 2) for crop in crops)
        opacity = to_numpy(batch["opacity"])
        seeds = to_numpy(batch["seed"])
        composites, masks = pixels.overpaint(
            top, hidden, opacity, seeds, blend_settings
        )
        return {"composite_pixels": pixels.interleave(composites), "mask_pixels": masks}

    drop_cols = [
        "seed",
        "opacity",
        *(() if keep_sources else (f"{name}_pixels" for name in SIDES)),
    ]
    seeded_df = pairs_df.withColumn("seed", row_seed(seed, "pair noise", "id"))
    return map_batches(
        seeded_df,
        render_batch,
        "composite_pixels binary, mask_pixels binary",
        drops=drop_cols,
    )


def audit_leakage(pairs_df: DataFrame, works_df: DataFrame) -> DataFrame:
    """Return pair sides whose source is missing from the release, appears in another split or has stale labels."""
    stack_args = ", ".join(
        f"'{side}', {side}_source, "
        + ", ".join(f"{side}_{idx}" for idx in _CLASS_INDEX_COLUMNS)
        for side in SIDES
    )
    sides_df = pairs_df.selectExpr(
        "id",
        "split",
        f"stack(2, {stack_args}) as (side, source, {', '.join(_CLASS_INDEX_COLUMNS)})",
    )
    release_df = works_df.selectExpr(
        "filename as source", "split", *_CLASS_INDEX_COLUMNS
    )

    # Reduce each lookup table to one row per join key first, so duplicate sources cannot cause join fan-out.
    split_counts_df = release_df.groupBy("source", "split").agg(
        F.expr("count(*) as in_split")
    )
    source_counts_df = split_counts_df.groupBy("source").agg(
        F.expr("sum(in_split) as listings")
    )
    labels_df = (
        release_df.selectExpr("source", *_CLASS_INDEX_COLUMNS, "true as labels_match")
        .dropna()
        .distinct()
    )
    joined_df = non_null_df = sides_df.filter("source is not null")
    for lookup_df, extra_keys in (
        (source_counts_df, ()),
        (split_counts_df, ("split",)),
        (labels_df, _CLASS_INDEX_COLUMNS),
    ):
        joined_df = lookup_join(
            joined_df, lookup_df, ["source", *extra_keys], keys_from=non_null_df
        )
    issue_expr = """case when listings is null then 'unknown_source' when in_split is null then 'wrong_split'
                    when in_split < listings then 'shared_source' when labels_match is null then 'stale_labels' end"""
    audit_df = joined_df.selectExpr(
        "id",
        "side",
        "split",
        "source",
        f"{issue_expr} as issue",
        "coalesce(listings, 0) as listings",
    )
    return audit_df.filter("issue is not null")
