"""Compute losses from logged model outputs, per example, batch and epoch.

Per-row losses are computed before deduplication and batch aggregation, so those steps do not shuffle the logits.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.functions import losses
from overpaint.functions.arrow import to_numpy
from overpaint.operators.batches import map_batches
from overpaint.operators.joins import lookup_join
from overpaint.schemas import LOGITS, TASKS
from overpaint.settings import LossSettings

BATCH_KEYS = ("run_name", "epoch", "split", "batch_id")
_TARGET_COLUMNS = tuple(f"{task}_target" for task in TASKS)


def _compute_example_losses(
    scored: DataFrame,
    keys: Sequence[str],
    settings: LossSettings,
    prefixes: Sequence[str] = ("",),
    with_dice: bool = False,
) -> DataFrame:
    """Compute a ``<prefix><task>_loss`` against each ``<prefix><task>_target``, then deduplicate on ``keys``."""
    input_columns = [
        *LOGITS.names,
        *(prefix + target for prefix in prefixes for target in _TARGET_COLUMNS),
    ]
    output_columns = [
        f"{prefix}{task}_loss" for prefix in prefixes for task in TASKS
    ] + (["dice"] if with_dice else [])

    def compute_losses(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        results = {}
        for task, column in zip(TASKS, LOGITS.names):
            logits = to_numpy(batch[column]).astype(np.float64).reshape(len(batch), -1)
            for prefix in prefixes:
                targets = _extract_targets(batch, prefix, task)
                results[f"{prefix}{task}_loss"] = losses.example_losses(
                    task, logits, targets, settings.label_smoothing
                )
            if task == "heatmap" and with_dice:
                results["dice"] = losses.dice(logits, to_numpy(batch["heatmap_target"]))
        return {
            name: pa.array(values, mask=np.isnan(values))
            for name, values in results.items()
        }

    added_schema = ", ".join(f"{name} double" for name in output_columns)
    row_losses = map_batches(
        scored.selectExpr(*keys, *input_columns),
        compute_losses,
        added_schema,
        drops=input_columns,
    )
    return row_losses.dropDuplicates(list(keys))


def _extract_targets(batch: pa.RecordBatch, prefix: str, task: str) -> np.ndarray:
    """Read ``<prefix><task>_target``, falling back to the row's own target if null. Partner masks arrive bit-packed."""
    targets = to_numpy(batch[f"{task}_target"])
    prefixed_targets = batch[f"{prefix}{task}_target"]
    if prefix and prefixed_targets.null_count < len(prefixed_targets):
        targets = targets.copy()
        partner_targets = to_numpy(prefixed_targets.drop_null())
        if task == "heatmap":
            partner_targets = np.unpackbits(
                partner_targets, axis=1, count=targets.shape[1]
            )
        targets[to_numpy(prefixed_targets.is_valid())] = partner_targets
    return targets


def _partner_targets(scored: DataFrame) -> DataFrame:
    """Build a lookup table of mixup partner targets, with masks packed to one bit per pixel."""

    def pack_masks(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            "partner_heatmap_target": np.packbits(
                to_numpy(batch["partner_heatmap_target"]) > 0, axis=1
            )
        }

    renamed = scored.selectExpr(
        *BATCH_KEYS,
        "score_id as partner_id",
        *(f"{name} as partner_{name}" for name in _TARGET_COLUMNS),
    )
    packed = map_batches(
        renamed,
        pack_masks,
        "partner_heatmap_target binary",
        drops=["partner_heatmap_target"],
    )
    return packed.dropDuplicates([*BATCH_KEYS, "partner_id"])


def _total(settings: LossSettings) -> str:
    terms = (
        f"{float(settings.weight(task))}D * coalesce({task}_loss, 0)" for task in TASKS
    )
    return f"{' + '.join(terms)} as total_loss"


def example_losses(
    scored: DataFrame, settings: LossSettings = LossSettings()
) -> DataFrame:
    """Compute each example's five losses against its own targets, and the Dice score of its heatmap against the mask."""
    return _compute_example_losses(scored, ["score_id"], settings, with_dice=True)


def batch_losses(
    scored: DataFrame, settings: LossSettings = LossSettings()
) -> DataFrame:
    """Compute each batch's mean losses and weighted total. A loss with no examples is null and adds 0 to the total."""
    mean_losses = (F.expr(f"avg({task}_loss) as {task}_loss") for task in TASKS)
    row_losses = _compute_example_losses(scored, [*BATCH_KEYS, "score_id"], settings)
    return (
        row_losses.groupBy(*BATCH_KEYS)
        .agg(F.expr("count(*) as examples"), *mean_losses)
        .selectExpr("*", _total(settings))
    )


def mixup_losses(
    scored: DataFrame, settings: LossSettings = LossSettings()
) -> DataFrame:
    """Compute each batch's losses against its own and its partners' targets, weighted by ``mix_lambda``.

    A row whose partner is missing from its batch falls back to its own targets. Self-paired rows skip the join.
    """
    keys = [*BATCH_KEYS, "score_id", "mix_lambda"]
    is_self_paired = F.expr("partner_id <=> score_id")
    partner_loss_columns = {
        f"partner_{task}_loss": F.col(f"{task}_loss") for task in TASKS
    }
    self_paired_losses = _compute_example_losses(
        scored.filter(is_self_paired), keys, settings
    ).withColumns(partner_loss_columns)
    with_partners = lookup_join(
        scored.filter(~is_self_paired),
        _partner_targets(scored),
        [*BATCH_KEYS, "partner_id"],
    )

    def build_loss_expr(task: str) -> str:
        own_term = f"avg(mix_lambda) * avg({task}_loss)"
        partner_term = f"(1 - avg(mix_lambda)) * avg(partner_{task}_loss)"
        return f"coalesce({own_term} + {partner_term}, {own_term}, {partner_term}) as {task}_loss"

    return (
        _compute_example_losses(with_partners, keys, settings, ("", "partner_"))
        .unionByName(self_paired_losses)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.expr("avg(mix_lambda) as mix_lambda"),
            *(F.expr(build_loss_expr(task)) for task in TASKS),
        )
        .selectExpr("*", _total(settings))
    )


def epoch_losses(
    scored: DataFrame, settings: LossSettings = LossSettings()
) -> DataFrame:
    """Compute train and validation losses per run and epoch as the unweighted mean of :func:`mixup_losses`."""
    loss_names = [*TASKS, "total"]
    stack_args = ", ".join(f"split || '_{name}', {name}_loss" for name in loss_names)
    return (
        mixup_losses(scored.filter("split in ('train', 'val')"), settings)
        .selectExpr(
            "run_name",
            "epoch",
            f"stack({len(loss_names)}, {stack_args}) as (metric, loss)",
        )
        .filter("loss is not null")
        .groupBy("run_name", "epoch", "metric")
        .agg(F.expr("avg(loss) as metric_value"), F.expr("count(*) as batches"))
    )
