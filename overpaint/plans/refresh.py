"""Resumable pipelines from the catalog to gold and from the catalog to a published model.

Each stage reads only what upstream stages wrote to the lake, so any stage can also be run on its own.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from overpaint.functions.network import Network
from overpaint.operators import releases, scoring
from overpaint.operators.labels import decode_labels
from overpaint.operators.training import picture_examples
from overpaint.plans import bronze, evaluation, gold, silver, synthesis, training
from overpaint.plans.stages import Stage, run_stages
from overpaint.runtime import spread
from overpaint.schemas import (
    CATALOG,
    GOLD,
    LABEL_COLUMNS,
    PICTURE_STORE,
    UNMAPPED_INDEX,
)
from overpaint.settings import CleaningRules, Settings
from overpaint.sources import exports
from overpaint.sources.models import load_model, save_model
from overpaint.sources.tables import read_parquet, write_parquet


@dataclass(frozen=True)
class Lake:
    """Output locations of the pipeline stages."""

    raw: str
    bronze: str
    silver: str
    gold: str
    synthetic: str
    training: str
    metrics: str
    evaluation: str
    published_model: str
    published_vocabularies: str
    markers: str

    @classmethod
    def at(cls, root: str) -> "Lake":
        """Return the standard lake layout under ``root``."""
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw",
            bronze=f"{root}/bronze",
            silver=f"{root}/silver",
            gold=f"{root}/gold",
            synthetic=f"{root}/synthetic",
            training=f"{root}/training",
            metrics=f"{root}/metrics",
            evaluation=f"{root}/evaluation",
            published_model=f"{root}/published/model.parquet",
            published_vocabularies=f"{root}/published/vocabularies",
            markers=f"{root}/stages",
        )

    @property
    def labels(self) -> str:
        """Location of the gold layer's CSV release."""
        return gold.labels_location(self.gold)


def catalog_stages(
    spark: SparkSession, catalog_location: str, lake: Lake, settings: Settings
) -> list[Stage]:
    """Return the stages that build gold from a catalog stored as Parquet or as a ``*.csv`` file."""
    rules = settings.cleaning

    def land_catalog() -> None:
        if catalog_location.endswith(".csv"):
            catalog_df = exports.read_catalog_text(
                spark, catalog_location, settings.one_record_per_line
            )
        else:
            catalog_df = read_parquet(spark, catalog_location, CATALOG)
        exports.write_csv(spread(catalog_df), lake.raw)

    return [
        Stage("raw", land_catalog, catalog_location),
        Stage("bronze", lambda: bronze.ingest_csv(spark, lake.raw, lake.bronze)),
        Stage(
            "silver",
            lambda: silver.build_silver(spark, lake.bronze, lake.silver, rules),
            rules,
        ),
        Stage(
            "gold",
            lambda: gold.build_gold(spark, lake.silver, lake.gold, settings.gold),
            settings.gold,
        ),
    ]


def model_stages(
    spark: SparkSession, store_location: str, lake: Lake, settings: Settings
) -> list[Stage]:
    """Return the stages that build and publish a model from gold and the image store."""
    best_model_location = training.model_location(lake.training)

    def synthesize_pairs() -> None:
        works_df = read_parquet(spark, lake.gold, GOLD)
        images_df = read_parquet(spark, store_location, PICTURE_STORE)
        synthesis.synthesize(works_df, images_df, lake.synthetic, settings.synthesis)

    def publish_model() -> None:
        # A gold rebuild may change the class indexes, so publish a snapshot of the vocabularies with the model.
        write_parquet(
            exports.read_published_vocabularies(spark, lake.labels),
            lake.published_vocabularies,
        )
        save_model(spark, load_model(spark, best_model_location), lake.published_model)

    return [
        Stage("synthesis", synthesize_pairs, (store_location, settings.synthesis)),
        Stage(
            "training",
            lambda: _train_on_pixels(spark, lake, settings),
            (settings.picture_training, settings.sizes),
        ),
        Stage(
            "evaluation",
            lambda: evaluation.evaluate(
                spark, best_model_location, lake.synthetic, lake.evaluation
            ),
        ),
        Stage("publication", publish_model),
    ]


def _train_on_pixels(spark: SparkSession, lake: Lake, settings: Settings) -> None:
    """Train a new image model with classification heads sized to the gold vocabularies."""
    sizes = settings.sizes
    image_size = settings.synthesis.picture_side
    agg_exprs = (
        f"struct(max({task}_idx) as last, max({task}_idx) filter (where {label_col} is null) as unlabelled) as {task}"
        for task, label_col in LABEL_COLUMNS.items()
    )
    index_stats = (
        read_parquet(spark, lake.gold, GOLD).selectExpr(*agg_exprs).first().asDict()
    )
    head_sizes = {task: max(stats.last, 0) + 1 for task, stats in index_stats.items()}
    head_sizes |= {"hidden": 1, "heatmap": sizes.heatmap_side**2}
    initial_model = Network.untrained(
        3 * image_size**2, head_sizes, sizes.encoder, settings.picture_training.seed
    )

    pairs_df = synthesis.read_training_set(spark, lake.synthetic)
    # The null label has a class index, but a missing label cannot be learned from an image, so treat it as unmapped.
    for task, stats in index_stats.items():
        if stats.unlabelled is not None:
            pairs_df = pairs_df.replace(
                stats.unlabelled, UNMAPPED_INDEX, f"top_{task}_idx"
            )
    examples_df = picture_examples(pairs_df, image_size, sizes.heatmap_side)
    training.train(
        examples_df,
        initial_model,
        lake.training,
        settings.picture_training,
        lake.metrics,
    )


def refresh_catalog(
    spark: SparkSession,
    catalog_location: str,
    lake: Lake,
    settings: Settings = Settings(),
    *,
    only: str | None = None,
    resume: bool = True,
) -> list[str]:
    """Land a catalog table as CSV, build bronze, silver and gold, and return the names of the stages that ran.

    Completed stages are skipped; pass ``resume=False`` when the catalog has changed.
    """
    stages = catalog_stages(spark, catalog_location, lake, settings)
    return run_stages(spark, lake.markers, stages, only=only, resume=resume)


def refresh_everything(
    spark: SparkSession,
    catalog_location: str,
    store_location: str,
    lake: Lake,
    settings: Settings = Settings(),
    *,
    only: str | None = None,
    resume: bool = True,
) -> list[str]:
    """Like :func:`refresh_catalog`, but also synthesize pairs from gold, then train, evaluate and publish a model."""
    stages = catalog_stages(spark, catalog_location, lake, settings)
    stages += model_stages(spark, store_location, lake, settings)
    return run_stages(spark, lake.markers, stages, only=only, resume=resume)


def build_style_funnel(
    spark: SparkSession, lake: Lake, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count the rows per style at each pipeline step, using the stored layers."""
    bronze_df = read_parquet(spark, lake.bronze, CATALOG)
    gold_df = read_parquet(spark, lake.gold, GOLD)
    return releases.style_funnel(
        bronze_df, silver.read_silver(spark, lake.silver), gold_df, rules
    )


def predict_test_pairs(spark: SparkSession, lake: Lake) -> DataFrame:
    """Predict each test pair's style, artist and genre labels using the published model and vocabularies."""
    test_df = synthesis.read_training_set(spark, lake.synthetic).filter(
        "split = 'test'"
    )
    model = load_model(spark, lake.published_model)
    composites_df = test_df.select("id", "top_source", "hidden_source", "composite")
    predictions_df = scoring.classify_pictures(composites_df, "composite", model)
    vocabularies_df = gold.read_vocabularies(spark, lake.published_vocabularies)
    return decode_labels(predictions_df, vocabularies_df, display=False)
