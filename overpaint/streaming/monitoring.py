"""Streaming jobs that update training run metrics as logs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from overpaint.operators import metrics, runs
from overpaint.runtime import cached
from overpaint.schemas import (
    DAILY_ACCURACY,
    RUN_LOSSES,
    RUN_METRICS,
    RUN_STATUS,
    SCORED_EXAMPLES,
)
from overpaint.settings import TrainingSettings
from overpaint.sources.keyed_table import KeyedTable
from overpaint.streaming.files import Feed, deduplicate_stream

_DAILY_KEY_COLUMNS = ("run_name", "split", "scored_day")


def get_daily_accuracy_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table written by :func:`track_daily_accuracy`."""
    return KeyedTable(spark, location, DAILY_ACCURACY, _DAILY_KEY_COLUMNS)


def track_daily_accuracy(
    spark: SparkSession, source: Feed, location: str
) -> StreamingQuery:
    """Upsert accuracies per run, split and UTC day. Each example counts once, on its event date, even if it is late."""
    scored_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400))) as scored_day"
    )
    raw_outcomes_df = metrics.get_raw_outcomes(
        source.read(spark, SCORED_EXAMPLES), "run_name", "split", scored_day
    )
    outcomes_df = deduplicate_stream(raw_outcomes_df, "score_id")
    return source.for_each_batch(
        metrics.accuracies(outcomes_df, _DAILY_KEY_COLUMNS),
        get_daily_accuracy_table(spark, location).upsert,
    )


def get_run_status_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the run status table written by :func:`watch_early_stopping`."""
    return KeyedTable(spark, f"{location}/status", RUN_STATUS, ["run_id"])


def watch_early_stopping(
    spark: SparkSession,
    source: Feed,
    location: str,
    patience: int = TrainingSettings.patience,
) -> StreamingQuery:
    """Upsert each run's best epoch and early stopping decision.

    A late or corrected epoch can change the decision, so all validation losses are stored too, and each run in a
    micro-batch is re-evaluated from its full history.
    """
    losses_table = KeyedTable(
        spark,
        f"{location}/losses",
        RUN_LOSSES,
        ["run_id", "epoch"],
        runs.log_precedence(),
    )

    def update_run_status(batch_df: DataFrame) -> None:
        with cached(batch_df) as new_losses_df:
            losses_table.upsert(new_losses_df)
            history_df = losses_table.read_matching(new_losses_df, ["run_id"])
            get_run_status_table(spark, location).upsert(
                runs.early_stopping(history_df, patience=patience)
            )

    losses_df = (
        source.read(spark, RUN_METRICS)
        .filter(f"metric = '{runs.VALIDATION_LOSS}'")
        .selectExpr(*RUN_LOSSES.names)
    )
    return source.for_each_batch(losses_df, update_run_status)
