"""Convert pairs to model examples: a standardised input tensor and its targets."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.functions import pixels
from overpaint.functions.arrow import to_numpy
from overpaint.functions.draws import row_seed
from overpaint.functions.pictures import is_valid_image
from overpaint.operators import augment
from overpaint.operators.batches import map_batches
from overpaint.operators.pairs import class_targets
from overpaint.operators.ranking import with_random_position
from overpaint.runtime import spread
from overpaint.schemas import CLASS_TASKS, TASKS
from overpaint.settings import DEFAULT_SEED, AugmentSettings

_TARGET_COLUMNS = tuple(f"{task}_target" for task in TASKS)


def _select_valid_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    valid_pairs = pairs.filter(is_valid_image("composite", "mask_image"))
    return spread(
        valid_pairs.select(*columns, *class_targets(), "composite", "mask_image"), "id"
    )


def _with_tensors(
    df: DataFrame,
    preprocess: Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]],
    image_size: int,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace the images with the tensors and heatmap targets that ``preprocess`` returns for a batch and its masks."""

    def convert_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        inputs, masks = preprocess(
            batch, pixels.to_mask_targets(batch["mask_image"], image_size)
        )
        return {
            "tensor": inputs.astype(np.float32, copy=False),
            "heatmap_target": masks.astype(np.float32),
        }

    added_schema = "tensor array<float>, heatmap_target array<float>"
    return map_batches(
        df,
        convert_batch,
        added_schema,
        drops=["composite", "mask_image", *drop_columns],
        values_per_row=4 * image_size**2,
    )


def build_evaluation_examples(pairs: DataFrame, image_size: int) -> DataFrame:
    """Build examples from pairs with two valid images, resized to the model's input size without augmentation."""
    valid_pairs = _select_valid_pairs(pairs, "id", "split", "filename")
    examples = _with_tensors(
        valid_pairs,
        lambda batch, masks: (
            pixels.to_model_inputs(batch["composite"], image_size),
            masks,
        ),
        image_size,
    )
    return examples.selectExpr("id", "split", "filename", "tensor", *_TARGET_COLUMNS)


def build_training_examples(
    pairs: DataFrame,
    image_size: int,
    epoch: int = 1,
    settings: AugmentSettings = AugmentSettings(),
    move_masks: bool = False,
) -> DataFrame:
    """Build one epoch's augmented examples from pairs with two valid images.

    ``draws`` holds the sampled augmentation parameters as JSON. The mask is only resized, unless ``move_masks`` is
    set, in which case it gets the same crop, flip and rotation as the composite.
    """

    def augment_batch(
        batch: pa.RecordBatch, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return augment.augmented_inputs(batch, image_size), (
            augment.moved_masks(batch, masks, image_size) if move_masks else masks
        )

    steps = augment.training_chain(image_size)
    param_columns = [name for step in steps for name in step.columns]
    pairs_with_params = augment.with_draws(
        _select_valid_pairs(pairs, "id", "filename"), steps, epoch, settings
    ).selectExpr(
        "*",
        f"to_json(struct({', '.join(param_columns)}), map('ignoreNullFields', 'false')) as draws",
    )
    return _with_tensors(
        pairs_with_params, augment_batch, image_size, param_columns
    ).selectExpr("id", "filename", "draws", "tensor", *_TARGET_COLUMNS)


def build_mixup_batches(
    pairs: DataFrame,
    image_size: int,
    epoch: int = 1,
    batch_size: int = 32,
    alpha: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle pairs with a valid composite into batches and apply mixup to each with a partner from the same batch.

    Each batch samples one ``mix_lambda`` from Beta(alpha, alpha), or 1 if ``alpha`` is 0, and one permutation of its
    rows. The ``_a`` targets are the row's own and the ``_b`` targets are its partner's.
    """
    examples = pairs.filter(is_valid_image("composite")).select(
        "id",
        F.lit(epoch).alias("epoch"),
        F.struct("id", "composite", *class_targets()).alias("example"),
    )
    # Zipping two independent orderings of a batch gives a random permutation without a join.
    zip_expr = "inline(arrays_zip(sort_array(members.example), sort_array(members).example)) as (a, b)"
    with_partners = (
        with_random_position(examples, ["epoch"], ["epoch", "id"], seed, "batches")
        .withColumn("lot", row_seed(seed, "partner", "epoch", "id"))
        .groupBy(F.expr(f"position div {batch_size} as batch_no"))
        .agg(F.expr("collect_list(struct(lot, example)) as members"))
        .selectExpr("batch_no", zip_expr)
    )
    targets = {
        f"{task}_{role}": f"{role}.{task}_target"
        for role in "ab"
        for task in (*CLASS_TASKS, "hidden")
    }
    flattened = with_partners.selectExpr(
        "a.id",
        "batch_no",
        "b.id as partner_id",
        "a.composite as own",
        "b.composite as partner",
        *(f"{source} as {name}" for name, source in targets.items()),
    ).withColumn("seed", row_seed(seed, "mix", str(epoch), "batch_no"))

    def apply_mixup(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        seeds, seed_indices = np.unique(to_numpy(batch["seed"]), return_inverse=True)
        batch_lambdas = [
            np.random.default_rng(batch_seed).beta(alpha, alpha) if alpha > 0 else 1.0
            for batch_seed in seeds
        ]
        row_lambdas = np.array(batch_lambdas)[seed_indices]
        inputs, partner_inputs = (
            pixels.to_model_inputs(batch[name], image_size)
            for name in ("own", "partner")
        )
        mixed_inputs = partner_inputs + row_lambdas[:, None, None, None] * (
            inputs - partner_inputs
        )
        return {"mix_lambda": row_lambdas, "tensor": mixed_inputs.astype(np.float32)}

    added_schema = "mix_lambda double, tensor array<float>"
    mixed = map_batches(
        flattened,
        apply_mixup,
        added_schema,
        drops=["own", "partner", "seed"],
        values_per_row=6 * image_size**2,
    )
    return mixed.selectExpr(
        "id", "batch_no", "partner_id", "mix_lambda", "tensor", *targets
    )
