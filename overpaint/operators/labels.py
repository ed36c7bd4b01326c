"""Label vocabularies, stored as (task, idx, label) rows: building, encoding, decoding and drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.functions.text import null_to_empty
from overpaint.operators.joins import lookup_join
from overpaint.operators.ranking import with_label_position
from overpaint.runtime import fits_broadcast, materialize
from overpaint.schemas import CLASS_TASKS, LABEL_COLUMNS, UNKNOWN_LABEL, UNMAPPED_INDEX
from overpaint.settings import GoldSettings


def display_name() -> Column:
    """Format a vocabulary label for display, replacing underscores with spaces except in artist names."""
    return F.expr("if(task = 'artist', label, replace(label, '_', ' '))")


def build_vocabularies(
    works: DataFrame, min_artist_works: int = GoldSettings.min_artist_works
) -> DataFrame:
    """Index each task's labels from 0 in code-point order, nulls first, excluding artists below ``min_artist_works``."""
    stack_args = ", ".join(
        f"'{task}', {column}" for task, column in LABEL_COLUMNS.items()
    )
    label_counts = (
        works.selectExpr(f"stack({len(LABEL_COLUMNS)}, {stack_args}) as (task, label)")
        .groupBy("task", "label")
        .agg(F.expr("count(*) as works"))
        .filter(f"task != 'artist' or works >= {min_artist_works}")
    )
    return with_label_position(label_counts, ["task"], ["label"]).selectExpr(
        "task", "int(position) as idx", "label", "works"
    )


def encode_labels(works: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add the three class index columns, with -1 for out-of-vocabulary labels. Each vocabulary's labels must be unique."""
    encoded = works
    for task, column in LABEL_COLUMNS.items():
        entries = vocabularies.filter(f"task = '{task}'").selectExpr(
            f"label as {column}", f"idx as {task}_idx"
        )
        encoded = lookup_join(encoded, entries, [column], keys_from=works)
    return encoded.fillna(UNMAPPED_INDEX, [f"{task}_idx" for task in CLASS_TASKS])


def encode_labels_from_export(works: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Apply :func:`encode_labels` with vocabularies read from a CSV export.

    The CSV round trip turns null labels into empty strings, so nulls in ``works`` are filled to match. Duplicate
    vocabulary labels resolve to their lowest index.
    """
    entries = vocabularies.groupBy("task", "label").agg(F.expr("min(idx) as idx"))
    return encode_labels(works.fillna("", list(LABEL_COLUMNS.values())), entries)


def decode_labels(
    df: DataFrame,
    vocabularies: DataFrame,
    tasks: Sequence[str] = CLASS_TASKS,
    *,
    display: bool = True,
) -> DataFrame:
    """Add the label for each ``<task>_idx``: 'unknown' if the index is not in the vocabulary, null if it is null."""
    label = display_name() if display else F.col("label")
    # A salted join reads its input twice, so materialize to avoid recomputing what is usually model output.
    if not fits_broadcast(vocabularies):
        df = materialize(df)
    decoded = df
    for task in tasks:
        entries = vocabularies.filter(f"task = '{task}'").select(
            F.expr(f"idx as {task}_idx"), label.alias(task)
        )
        decoded = lookup_join(decoded, entries, [f"{task}_idx"], keys_from=df)
    return decoded.withColumns(
        {
            task: F.expr(f"nvl2({task}_idx, coalesce({task}, '{UNKNOWN_LABEL}'), null)")
            for task in tasks
        }
    )


def vocabulary_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each label's old and new vocabulary index, with a status of 'added', 'removed', 'moved' or 'same'."""
    label = null_to_empty("label").alias("label")
    combined = old.select("task", label, F.expr("idx as old_idx")).unionByName(
        new.select("task", label, F.expr("idx as new_idx")), allowMissingColumns=True
    )
    status = """case when old_idx is null then 'added' when new_idx is null then 'removed'
                     when old_idx = new_idx then 'same' else 'moved' end"""
    return (
        combined.groupBy("task", "label")
        .agg(F.expr("min(old_idx) as old_idx"), F.expr("min(new_idx) as new_idx"))
        .selectExpr("*", f"{status} as status")
    )
