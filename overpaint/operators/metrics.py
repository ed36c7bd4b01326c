"""Evaluation metrics over *outcomes*: one row per example, with ``<task>_idx`` and ``<task>_target`` for each
classification task, ``hidden_logit`` and ``hidden_target``. Metrics are grouped by ``group_cols``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.functions.logits import predicted_class
from overpaint.functions.pictures import opacity_bucket
from overpaint.operators.joins import lookup_join
from overpaint.schemas import CLASS_TASKS, UNKNOWN_LABEL, UNMAPPED_INDEX

_DETECTION_CORRECT_EXPR = "(hidden_logit > 0) = (hidden_target = 1)"
# Monotonic in the logit, with 128 buckets per power of two. Each bucket holds at most about 100,000 distinct floats,
# and there are roughly as many buckets.
_LOGIT_BUCKET_EXPR = "if(hidden_logit = 0, 0D, signum(hidden_logit) * rint(128 * (log2(abs(hidden_logit)) + 1100)))"


def get_outcomes(scored_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert logged model outputs to deduplicated outcomes, one row per ``score_id``, including ``extra_cols``.

    Logits are reduced to class indices before deduplication, so only a few bytes per example are shuffled.
    """
    return get_raw_outcomes(scored_df, *extra_cols).distinct()


def get_raw_outcomes(scored_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the same columns as :func:`get_outcomes`, without deduplicating."""
    prediction_cols = [
        predicted_class(f"{task}_logits").alias(f"{task}_idx") for task in CLASS_TASKS
    ]
    target_cols = [f"{task}_target" for task in (*CLASS_TASKS, "hidden")]
    return scored_df.select(
        "score_id", *extra_cols, *prediction_cols, "hidden_logit", *target_cols
    )


def get_detection_outcomes(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return only the detection columns of :func:`get_outcomes`, to avoid reading the logit arrays."""
    return scored_df.select(
        "score_id", *group_cols, "hidden_logit", "hidden_target"
    ).distinct()


def _unpivot_predictions(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{task}', {task}_target, {task}_idx" for task in CLASS_TASKS
    )
    unpivoted_df = outcomes_df.selectExpr(
        *group_cols,
        f"stack({len(CLASS_TASKS)}, {stack_args}) as (task, target_idx, predicted_idx)",
    )
    return unpivoted_df.filter(f"target_idx != {UNMAPPED_INDEX}")


def confusion_counts(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix as counts and as fractions of each target class, skipping unmapped targets."""
    partition_keys = ", ".join([*group_cols, "task", "target_idx"])
    counts_df = (
        _unpivot_predictions(outcomes_df, group_cols)
        .groupBy(*group_cols, "task", "target_idx", "predicted_idx")
        .agg(F.expr("count(*) as examples"))
    )
    return counts_df.selectExpr(
        "*",
        f"examples / sum(examples) over (partition by {partition_keys}) as target_share",
    )


def class_scores(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class that occurs as a target or a prediction."""
    unpivot_expr = (
        "stack(2, target_idx, true, predicted_idx, false) as (class_idx, as_target)"
    )
    return (
        _unpivot_predictions(outcomes_df, group_cols)
        .selectExpr(
            *group_cols, "task", "target_idx = predicted_idx as hit", unpivot_expr
        )
        .groupBy(*group_cols, "task", "class_idx")
        .agg(
            F.expr("count_if(as_target) as support"),
            F.expr("count_if(not as_target) as predicted"),
            F.expr("count_if(as_target and hit) as correct"),
        )
        .selectExpr(
            "*",
            "correct / greatest(predicted, 1) as class_precision",
            "correct / greatest(support, 1) as class_recall",
            "2 * correct / (support + predicted) as f1",
        )
    )


def class_report(
    outcomes_df: DataFrame, group_cols: Sequence[str], vocabularies_df: DataFrame
) -> DataFrame:
    """Return :func:`class_scores` joined with the class labels."""
    labels_df = vocabularies_df.selectExpr("task", "idx as class_idx", "label")
    key_cols = [*group_cols, "task", "class_idx"]
    return lookup_join(
        class_scores(outcomes_df, group_cols), labels_df, ["task", "class_idx"]
    ).selectExpr(
        *key_cols,
        f"coalesce(label, '{UNKNOWN_LABEL}') as label",
        f"* except ({', '.join(key_cols)}, label)",
    )


def task_metrics(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy and support-weighted F1 for each classification task."""
    return (
        class_scores(outcomes_df, group_cols)
        .groupBy(*group_cols, "task")
        .agg(
            F.expr("sum(support) as examples"),
            F.expr("sum(correct) / sum(support) as accuracy"),
            F.expr("sum(support * f1) / sum(support) as weighted_f1"),
        )
    )


def _rank_sum(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate the Mann-Whitney U statistic, ``wins``, adding one per positive and lower-ranked negative."""
    negatives_below = f"sum(negatives) over (partition by {', '.join(group_cols)} order by {order_col}) - negatives"
    count_cols = [
        name
        for name in ("positives", "negatives", "correct")
        if name in counts_df.columns
    ]
    ranked_df = counts_df.selectExpr(
        *group_cols,
        *count_cols,
        f"wins + double(positives) * ({negatives_below}) as wins",
    )
    return ranked_df.groupBy(*group_cols).agg(
        *(F.expr(f"sum({name}) as {name}") for name in (*count_cols, "wins"))
    )


def _aggregate_tied_logits(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each group to one row per distinct logit. Each tied positive-negative pair adds 0.5 to ``wins``."""
    return (
        outcomes_df.groupBy(*group_cols, "hidden_logit")
        .agg(
            F.expr("count_if(hidden_target = 1) as positives"),
            F.expr("count_if(hidden_target = 0) as negatives"),
            F.expr(f"count_if({_DETECTION_CORRECT_EXPR}) as correct"),
        )
        .selectExpr("*", "positives / 2 * negatives as wins")
    )


def detection_metrics(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute detection accuracy and exact ROC AUC. AUC is null unless both classes occur.

    To avoid sorting a whole group in one task, ties are aggregated first, then logits are ranked within narrow
    buckets, and finally the buckets are ranked.
    """
    bucketed_df = _aggregate_tied_logits(outcomes_df, group_cols).selectExpr(
        "*", f"{_LOGIT_BUCKET_EXPR} as band"
    )
    return _rank_sum(
        _rank_sum(bucketed_df, [*group_cols, "band"], "hidden_logit"),
        group_cols,
        "band",
    ).selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "correct / (positives + negatives) as accuracy",
        "try_divide(wins, double(positives) * negatives) as auc",
    )


def approximate_auc(
    outcomes_df: DataFrame, group_cols: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Estimate ROC AUC from one aggregation, to within ``1.5 / num_quantiles`` for any logit distribution.

    Each class is summarized by ``num_quantiles`` evenly spaced quantiles of its logits, which are ranked exactly.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    sketches_df = outcomes_df.groupBy(*group_cols, "hidden_target").agg(
        F.expr("count(*) as examples"),
        F.expr(
            f"percentile_approx(hidden_logit, array({probabilities}), {4 * num_quantiles}) as quantiles"
        ),
    )
    group_window = f"over (partition by {', '.join(group_cols)})"
    quantiles_df = sketches_df.selectExpr(
        "*",
        f"sum(examples * hidden_target) {group_window} as all_positives",
        f"sum(examples * (1 - hidden_target)) {group_window} as all_negatives",
    ).selectExpr("* except (quantiles)", "explode(quantiles) as hidden_logit")
    key_cols = [*group_cols, "all_positives", "all_negatives"]
    return _rank_sum(
        _aggregate_tied_logits(quantiles_df, key_cols), key_cols, "hidden_logit"
    ).selectExpr(
        *group_cols,
        "all_positives as positives",
        "all_negatives as negatives",
        "try_divide(wins, positives * negatives) as auc",
    )


def evaluation_report(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all metrics as (metric, metric_value, examples) rows, omitting metrics with no examples."""
    output_aliases = "(metric, metric_value)"
    classification_df = task_metrics(outcomes_df, group_cols).selectExpr(
        *group_cols,
        f"stack(2, task || '_accuracy', accuracy, task || '_f1', weighted_f1) as {output_aliases}",
        "examples",
    )
    detection_df = detection_metrics(outcomes_df, group_cols).selectExpr(
        *group_cols,
        f"stack(2, 'hidden_accuracy', accuracy, 'hidden_auc', auc) as {output_aliases}",
        "positives + negatives as examples",
    )
    return classification_df.unionByName(detection_df)


def accuracies(outcomes_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the example count and all four accuracies as columns, in a single streaming-compatible aggregation."""
    correct_exprs = {
        task: f"{task}_idx = nullif({task}_target, {UNMAPPED_INDEX})"
        for task in CLASS_TASKS
    }
    correct_exprs["hidden"] = _DETECTION_CORRECT_EXPR
    accuracy_cols = (
        F.expr(f"avg(int({is_correct})) as {task}_accuracy")
        for task, is_correct in correct_exprs.items()
    )
    return outcomes_df.groupBy(*group_cols).agg(
        F.expr("count(*) as examples"), *accuracy_cols
    )


def accuracy_by_opacity(
    scored_df: DataFrame, pairs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute style accuracy, hidden-style prediction rate and detection rate per top-layer opacity bucket."""
    predicted_style = predicted_class("style_logits").alias("style_idx")
    predictions_df = scored_df.select(
        "score_id",
        *group_cols,
        "pair_id",
        "style_target",
        predicted_style,
        "hidden_logit",
    ).distinct()
    predicts_hidden_style = "style_idx != style_target and style_idx = hidden_style_idx"
    layers_df = pairs_df.select(
        F.expr("id as pair_id"),
        opacity_bucket("alpha").alias("alpha_band"),
        "hidden_style_idx",
    )
    return (
        lookup_join(
            predictions_df, layers_df, ["pair_id"], "inner", keys_from=scored_df
        )
        .groupBy(*group_cols, "alpha_band")
        .agg(
            F.expr("count(*) as examples"),
            F.expr("count_if(style_idx = style_target) / count(*) as style_accuracy"),
            F.expr(
                f"count_if({predicts_hidden_style}) / count(*) as hidden_style_share"
            ),
            F.expr("count_if(hidden_logit > 0) / count(*) as detected_share"),
        )
    )
