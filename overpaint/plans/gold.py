"""Gold layer: silver data balanced by style, label-encoded and split, plus its CSV release."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from overpaint.operators import labels, sampling
from overpaint.operators.joins import lookup_join
from overpaint.plans.reports import publish_report
from overpaint.plans.silver import read_silver
from overpaint.runtime import materialize
from overpaint.schemas import CLASS_TASKS, GOLD, SPLITS, UNMAPPED_INDEX, VOCABULARIES
from overpaint.settings import GoldSettings
from overpaint.sources import exports, storage
from overpaint.sources.tables import read_parquet, write_parquet


def labels_location(gold_location: str) -> str:
    """Return the path of the CSV release, a sibling of the gold layer."""
    return f"{gold_location.rstrip('/')}_labels"


def build_gold(
    spark: SparkSession,
    silver_location: str,
    gold_location: str,
    settings: GoldSettings = GoldSettings(),
) -> DataFrame:
    """Overwrite the gold table and its CSV release from the stored silver layer, and return the gold table.

    Vocabularies are fitted after the per-style cap and before splitting, so all splits share them.
    """
    silver_df = read_silver(spark, silver_location).drop("subset")
    sampled_df = materialize(
        sampling.cap_per_class(
            silver_df, "style", ["phash"], settings.max_per_style, settings.seed
        )
    )
    vocab_df = materialize(
        labels.build_vocabularies(sampled_df, settings.min_artist_works)
    )
    gold_df = sampling.with_split(
        labels.encode_labels(sampled_df, vocab_df),
        ["phash"],
        settings.shares,
        settings.seed,
    )

    counts = Observation()
    observed_df = gold_df.observe(
        counts,
        *(F.expr(f"count_if(split = '{split}') as {split}_rows") for split in SPLITS),
        F.expr(f"count_if(artist_idx != {UNMAPPED_INDEX}) as rows_with_artist_index"),
        F.expr(f"count_if(artist_idx = {UNMAPPED_INDEX}) as rows_without_artist_index"),
    )
    write_parquet(observed_df, gold_location, "split")

    stored_df = read_parquet(spark, gold_location, GOLD)
    exports.write_labels(stored_df, vocab_df, labels_location(gold_location))
    publish_report(spark, gold_location, "gold", counts.get)
    return stored_df


def load_release(spark: SparkSession, location: str) -> DataFrame:
    """Load the train, val and test works of a CSV release, joining the vocabulary label for each class index."""
    works_df = exports.read_published_works(spark, location).filter(
        f"split in {SPLITS}"
    )
    vocab_df = exports.read_published_vocabularies(spark, location)
    labeled_df = works_df
    for task in CLASS_TASKS:
        lookup_df = vocab_df.filter(f"task = '{task}'").selectExpr(
            f"idx as {task}_idx", f"label as {task}_label"
        )
        labeled_df = lookup_join(
            labeled_df, lookup_df, [f"{task}_idx"], keys_from=works_df
        )
    return labeled_df


def read_works(spark: SparkSession, location: str) -> DataFrame:
    """Read works from a CSV release or a gold table."""
    if storage.exists(spark, f"{location}/works"):
        return exports.read_published_works(spark, location)
    return read_parquet(spark, location, GOLD)


def read_vocabularies(spark: SparkSession, location: str) -> DataFrame:
    """Read vocabularies from a CSV release or a (task, idx, label) table."""
    if storage.exists(spark, f"{location}/works"):
        return exports.read_published_vocabularies(spark, location)
    return read_parquet(spark, location, VOCABULARIES)
