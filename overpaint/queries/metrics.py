"""Evaluation metrics and run summaries computed from logged model outputs and training metrics."""

from pyspark.sql import DataFrame, SparkSession

from overpaint.operators import losses, metrics, runs, scoring
from overpaint.schemas import CLASS_TASKS
from overpaint.sources.tables import read_table

_EPOCH_KEYS = ("run_name", "epoch")
_EPOCH_SPLIT_KEYS = (*_EPOCH_KEYS, "split")


def _read_scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_examples")


def _read_scored_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scored_examples(spark, data_dir).filter("split = 'test'")


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged example's logits into class labels, a hidden-layer prediction and a heatmap."""
    examples = _read_scored_examples(spark, data_dir).dropDuplicates(["score_id"])
    return scoring.decode_predictions(
        examples, read_table(spark, data_dir, "label_maps")
    ).selectExpr(
        "score_id",
        *(f"{task}_idx" for task in CLASS_TASKS),
        *CLASS_TASKS,
        "hidden_detected",
        "hidden_confidence",
        "verdict_confidence",
        "heatmap",
    )


def task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for each classification task, per run, epoch and split."""
    return metrics.task_metrics(
        metrics.get_outcomes(
            _read_scored_examples(spark, data_dir), *_EPOCH_SPLIT_KEYS
        ),
        _EPOCH_SPLIT_KEYS,
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class on the test split, per run and epoch."""
    outcomes = metrics.get_outcomes(
        _read_scored_test_examples(spark, data_dir), *_EPOCH_KEYS
    )
    return metrics.class_report(
        outcomes, _EPOCH_KEYS, read_table(spark, data_dir, "label_maps")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts on the test split, per run and epoch."""
    return metrics.confusion_counts(
        metrics.get_outcomes(_read_scored_test_examples(spark, data_dir), *_EPOCH_KEYS),
        _EPOCH_KEYS,
    )


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hidden-layer detector's accuracy and exact ROC AUC, per run, epoch and split."""
    return metrics.detection_metrics(
        metrics.get_detection_outcomes(
            _read_scored_examples(spark, data_dir), _EPOCH_SPLIT_KEYS
        ),
        _EPOCH_SPLIT_KEYS,
    )


def approx_detection_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the detector's ROC AUC to within 0.003 using sketches, per run, epoch and split."""
    return metrics.approximate_auc(
        metrics.get_detection_outcomes(
            _read_scored_examples(spark, data_dir), _EPOCH_SPLIT_KEYS
        ),
        _EPOCH_SPLIT_KEYS,
    )


def accuracy_by_opacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute style accuracy and detection rate on the test split, bucketed by top-layer opacity."""
    pairs = read_table(spark, data_dir, "training_pairs")
    return metrics.accuracy_by_opacity(
        _read_scored_test_examples(spark, data_dir), pairs, _EPOCH_KEYS
    )


def example_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five task losses for each logged example, to help identify a model's worst predictions."""
    return losses.example_losses(_read_scored_examples(spark, data_dir))


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted loss of each logged batch against its original targets."""
    return losses.batch_losses(_read_scored_examples(spark, data_dir))


def mixup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted loss of each logged batch with mixup applied, as in training."""
    return losses.mixup_losses(_read_scored_examples(spark, data_dir))


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's training and validation loss curves from its logged outputs."""
    return losses.epoch_losses(_read_scored_examples(spark, data_dir))


def early_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's best epoch and early stopping point, using a patience of seven epochs."""
    return runs.early_stopping(
        runs.validation_losses(read_table(spark, data_dir, "run_metrics"))
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged study's best trial and its hyperparameters."""
    return runs.best_trials(read_table(spark, data_dir, "run_metrics"))
