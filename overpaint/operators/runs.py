"""Evaluate training runs from their metric logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.operators.ranking import first_per_group
from overpaint.settings import TrainingSettings

VALIDATION_LOSS = "val_total"
TRIAL_SETTINGS = (
    "lr",
    "weight_decay",
    "freeze_layers",
    "dropout",
    "w_hidden",
    "w_heatmap",
)
# Aggregate equivalent of the log_precedence sort order.
_LATEST_VALUE_EXPR = "min(struct(-unix_micros(logged_at), metric_value))"


def log_precedence() -> list[Column]:
    """Return the sort order for deduplicating log entries: latest first, then smallest value, with NaN last."""
    return [F.desc("logged_at"), F.asc("metric_value")]


def deduplicate_metrics(log_df: DataFrame) -> DataFrame:
    """Return the latest value and the number of log ``entries`` for each run, epoch and metric."""
    latest_value = F.expr(f"{_LATEST_VALUE_EXPR}.metric_value as metric_value")
    return log_df.groupBy("run_id", "epoch", "metric").agg(
        latest_value, F.expr("count(*) as entries")
    )


def validation_losses(
    log_df: DataFrame, run_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return the latest validation loss for each run and epoch."""
    losses_df = log_df.filter(f"metric = '{VALIDATION_LOSS}'").select(
        *run_keys, "epoch", "metric_value", "logged_at"
    )
    return first_per_group(losses_df, [*run_keys, "epoch"], log_precedence())


def early_stopping(
    losses_df: DataFrame,
    run_keys: Sequence[str] = ("run_id",),
    patience: int = TrainingSettings.patience,
) -> DataFrame:
    """Find each run's best and last epoch under early stopping, given the output of :func:`validation_losses`.

    An epoch improves if its loss is strictly below all earlier ones. A run stops after ``patience`` consecutive epochs
    without improvement, and later entries are ignored. Each window partition holds one row per epoch of a single run.
    """
    epoch_window = f"partition by {', '.join(run_keys)} order by epoch"
    preceding_window = (
        f"{epoch_window} rows between unbounded preceding and 1 preceding"
    )
    return (
        losses_df.selectExpr(
            "*",
            f"row_number() over ({epoch_window}) as step",
            f"metric_value < least(min(metric_value) over ({preceding_window}), double('inf')) as improved",
        )
        .selectExpr(
            "*", f"step - max(if(improved, step, 0)) over ({epoch_window}) as stale"
        )
        .selectExpr(
            "*", f"max(stale) over ({preceding_window}) >= {patience} as too_late"
        )
        .filter("too_late is not true")
        .groupBy(*run_keys)
        .agg(
            F.expr("max(epoch) filter (where improved) as best_epoch"),
            F.expr("min(metric_value) filter (where improved) as best_loss"),
            F.expr("max(epoch) as last_epoch"),
            F.expr("max(step) as epochs_run"),
            F.expr(f"max(stale) >= {patience} as stopped"),
        )
    )


def best_trials(
    log_df: DataFrame, patience: int = TrainingSettings.patience
) -> DataFrame:
    """Return each study's lowest-loss trial under early stopping, with its hyperparameters and the trial count."""
    trial_keys = ["study_id", "run_id"]
    study_log_df = log_df.filter("study_id is not null")
    results_df = early_stopping(
        validation_losses(study_log_df, trial_keys), trial_keys, patience
    ).filter("best_loss is not null")
    best_trials_df = first_per_group(results_df, ["study_id"], ["best_loss", "run_id"])
    trial_counts_df = study_log_df.groupBy("study_id").agg(
        F.expr("count(distinct run_id) as trials")
    )

    param_metrics = tuple(f"param_{name}" for name in TRIAL_SETTINGS)
    param_exprs = (
        f"({_LATEST_VALUE_EXPR} filter (where metric = 'param_{name}')).metric_value as {name}"
        for name in TRIAL_SETTINGS
    )
    params_df = (
        study_log_df.filter(f"metric in {param_metrics}")
        .groupBy(*trial_keys)
        .agg(*map(F.expr, param_exprs))
    )
    report_df = best_trials_df.join(trial_counts_df, "study_id").join(
        params_df, trial_keys, "left"
    )
    return report_df.selectExpr(
        *trial_keys, "trials", "best_loss", "best_epoch", *TRIAL_SETTINGS
    )
