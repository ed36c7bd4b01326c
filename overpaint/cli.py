"""Command-line interface. Each command is a function whose parameters after the first two become CLI arguments."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from overpaint import queries
from overpaint.operators.deliveries import parse_delivery_lines, records
from overpaint.plans import (
    bronze,
    context_index,
    evaluation,
    gold,
    landing,
    pictures,
    predictions,
    refresh,
    silver,
    synthesis,
    training,
    tuning,
)
from overpaint.schemas import CATALOG, DELIVERIES, PICTURE_STORE
from overpaint.settings import Settings, load_settings
from overpaint.sources.files import read_folder_as_deliveries
from overpaint.sources.models import load_image_model
from overpaint.sources.tables import read_parquet, write_parquet
from overpaint.streaming import catalog, monitoring, serving
from overpaint.streaming.files import Feed

_ENCODER = "overpaint.functions.language:hashed_words"
_WRITER = "overpaint.functions.language:restate_findings"

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def land(
    spark: SparkSession, _: Settings, source: str, raw: str, folder: bool = False
) -> None:
    """Land files from a deliveries table or a directory in the raw zone."""
    landing.land_files(
        (
            read_folder_as_deliveries(spark, source)
            if folder
            else read_parquet(spark, source, DELIVERIES)
        ),
        raw,
    )


@_command
def build_bronze(
    spark: SparkSession,
    settings: Settings,
    raw: str,
    output: str,
    csv_export: bool = False,
) -> None:
    """Audit a raw zone, a deliveries table or a single CSV export, and ingest it into the bronze layer."""
    if csv_export:
        bronze.ingest_csv(spark, raw, output, settings.one_record_per_line)
    else:
        bronze.ingest_deliveries(spark, raw, output)


@_command
def build_silver(
    spark: SparkSession,
    settings: Settings,
    source: str,
    output: str,
    named_tables: bool = False,
) -> None:
    """Clean bronze data and write the silver layer, using either paths or table names."""
    job = silver.refresh_silver_table if named_tables else silver.build_silver
    job(spark, source, output, rules=settings.cleaning)


@_command
def start_silver(
    spark: SparkSession, settings: Settings, source: str, output: str
) -> None:
    """Initialize an incremental silver layer from bronze data, for merges and streaming jobs to update."""
    silver.append_to_silver(
        read_parquet(spark, source, CATALOG), output, settings.cleaning
    )


@_command
def merge_silver(
    spark: SparkSession, settings: Settings, raw: str, output: str
) -> None:
    """Merge delivered files into an incremental silver layer and show counts by change type."""
    incoming_df = records(parse_delivery_lines(bronze.read_deliveries(spark, raw)))
    silver.merge_into_silver(incoming_df, output, settings.cleaning).groupBy(
        "change"
    ).count().show()


@_command
def build_gold(
    spark: SparkSession, settings: Settings, source: str, output: str
) -> None:
    """Balance, encode and split silver data to build the gold layer and its CSV release."""
    gold.build_gold(spark, source, output, settings.gold)


@_command
def import_scans(spark: SparkSession, _: Settings, folder: str, store: str) -> None:
    """Recursively import JPEG and PNG scans from a directory into the image store."""
    pictures.import_scans(spark, folder, store)


@_command
def synthesize(
    spark: SparkSession, settings: Settings, release: str, store: str, output: str
) -> None:
    """Generate a training set of overpainted pairs from a release and the image store."""
    works_df = gold.read_works(spark, release)
    synthesis.synthesize(
        works_df, read_parquet(spark, store, PICTURE_STORE), output, settings.synthesis
    )


@_command
def export_pairs(spark: SparkSession, _: Settings, pairs: str, folder: str) -> None:
    """Export a training set as JPEG and PNG files."""
    pictures.export_training_set(synthesis.read_pairs(spark, pairs), folder)


@_command
def extract_features(
    spark: SparkSession,
    _: Settings,
    pairs: str,
    model: str,
    output: str,
    masks: bool = False,
) -> None:
    """Extract features from a training set with a saved encoder, and write them for the train and tune commands."""
    training.extract_features(spark, pairs, model, output, masks)


@_command
def train(
    spark: SparkSession,
    settings: Settings,
    pairs: str,
    run: str,
    heatmap: bool = False,
    log: str = "",
) -> None:
    """Train the four classifiers, or the heatmap head, on a table of pairs with precomputed features."""
    pairs_df = synthesis.read_pairs(spark, pairs)
    if heatmap:
        training.train_heatmap_head(
            pairs_df, run, settings.heatmap_training, settings.sizes, log
        )
    else:
        training.train_heads(pairs_df, run, settings.head_training, settings.sizes, log)


@_command
def tune(
    spark: SparkSession,
    settings: Settings,
    pairs: str,
    study: str,
    trials: int = 20,
    epochs: int = 0,
    model: str = "",
    log: str = "",
) -> None:
    """Start, resume or extend a hyperparameter search for training the classifiers or fine-tuning a saved model."""
    pairs_df = synthesis.read_pairs(spark, pairs)
    base_config = settings.network_tuning if model else settings.tuning
    base_config = dataclasses.replace(base_config, epochs=epochs or base_config.epochs)
    if model:
        trials_df = tuning.tune_network(
            pairs_df,
            model,
            study,
            trials,
            base_config,
            settings.augment,
            log_location=log,
        )
    else:
        trials_df = tuning.tune_heads(
            pairs_df, study, trials, base_config, settings.sizes, log_location=log
        )
    trials_df.drop("val_curve").orderBy("trial").show(trials, truncate=False)


@_command
def finetune(
    spark: SparkSession,
    settings: Settings,
    pairs: str,
    model: str,
    run: str,
    log: str = "",
) -> None:
    """Fine-tune a saved image model on augmented, mixed composites."""
    training.finetune(
        synthesis.read_pairs(spark, pairs),
        model,
        run,
        settings.finetuning,
        settings.augment,
        log,
    )


@_command
def evaluate(
    spark: SparkSession, _: Settings, model: str, pairs: str, report: str
) -> None:
    """Evaluate a saved image model on the test pairs."""
    evaluation.evaluate(spark, model, pairs, report).orderBy("metric").show()


@_command
def score(
    spark: SparkSession, _: Settings, store: str, model: str, output: str
) -> None:
    """Score every image in the store with a saved model and write the logits."""
    write_parquet(predictions.score_store(spark, store, model), output)


@_command
def build_index(
    spark: SparkSession,
    _: Settings,
    release: str,
    index: str,
    vocabularies: str = "",
    encoder: str = _ENCODER,
    keep_others: bool = False,
) -> None:
    """Rebuild the context index from a release, or upsert the release's chunks into the existing index."""
    context_index.build_context_index(
        spark, release, index, vocabularies, pkgutil.resolve_name(encoder), keep_others
    )


@_command
def predict(
    spark: SparkSession,
    _: Settings,
    uploads: str,
    model: str,
    vocabularies: str,
    output: str,
) -> None:
    """Run batch inference on a table of uploaded images."""
    predictions.predict_uploads(spark, uploads, model, vocabularies, output)


@_command
def report(
    spark: SparkSession,
    _: Settings,
    uploads: str,
    model: str,
    vocabularies: str,
    output: str,
) -> None:
    """Write a prediction report with a heatmap overlay for each uploaded image."""
    predictions.write_upload_reports(spark, uploads, model, vocabularies, output)


@_command
def explain(
    spark: SparkSession,
    _: Settings,
    uploads: str,
    model: str,
    vocabularies: str,
    index: str,
    output: str,
    encoder: str = _ENCODER,
    writer: str = _WRITER,
) -> None:
    """Run batch inference on a table of uploaded images, adding retrieved context and an explanation to each."""
    plugins = pkgutil.resolve_name(encoder), pkgutil.resolve_name(writer)
    predictions.explain_uploads(
        spark, uploads, model, vocabularies, index, output, *plugins
    )


@_command
def refresh_lake(
    spark: SparkSession,
    settings: Settings,
    source: str,
    lake: str,
    store: str = "",
    only: str = "",
    anew: bool = False,
) -> None:
    """Run or resume the catalog-to-gold pipeline. Given an image store, continue through to publishing a model."""
    options = {
        "lake": refresh.Lake.at(lake),
        "settings": settings,
        "only": only or None,
        "resume": not anew,
    }
    if store:
        refresh.refresh_everything(spark, source, store, **options)
    else:
        refresh.refresh_catalog(spark, source, **options)


@_command
def stream(
    spark: SparkSession,
    settings: Settings,
    job: str,
    folder: str,
    output: str,
    checkpoint: str,
    every: str = "",
    model: str = "",
    vocabularies: str = "",
    index: str = "",
) -> None:
    """Stream a directory into a table. Jobs: bronze, silver, index, predictions, context, accuracy, early-stop."""
    source = Feed(folder, checkpoint, every=every or None)
    jobs = {
        "bronze": lambda: catalog.ingest_deliveries(spark, source, output),
        "silver": lambda: catalog.maintain_silver(
            spark, source, output, settings.cleaning
        ),
        "index": lambda: serving.maintain_index(spark, source, output),
        "predictions": lambda: serving.predict_uploads(
            spark,
            source,
            load_image_model(spark, model),
            gold.read_vocabularies(spark, vocabularies),
            output,
        ),
        "context": lambda: serving.retrieve_context(
            spark, source, context_index.open_index(spark, index), output
        ),
        "accuracy": lambda: monitoring.track_daily_accuracy(spark, source, output),
        "early-stop": lambda: monitoring.watch_early_stopping(spark, source, output),
    }
    if job not in jobs:
        raise ValueError(
            f"No streaming job named {job!r}; choose from {', '.join(jobs)}"
        )
    if (job == "predictions" and not (model and vocabularies)) or (
        job == "context" and not index
    ):
        raise ValueError(
            "The predictions job needs --model and --vocabularies, and the context job needs --index"
        )
    jobs[job]().awaitTermination()


@_command
def query(
    spark: SparkSession, _: Settings, name: str, data_dir: str, output: str = ""
) -> None:
    """Run a predefined query on a directory of the standard tables, and show the result or write it as Parquet."""
    queries_by_name = queries.by_name()
    if name not in queries_by_name:
        raise ValueError(
            f"No query named {name!r}; choose from {', '.join(queries_by_name)}"
        )
    result_df = queries_by_name[name](spark, data_dir)
    if output:
        write_parquet(result_df, output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="overpaint",
        description="Locations are paths or URIs that Spark can reach.",
    )
    parser.add_argument(
        "--settings", help="a TOML file that overrides the default settings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option, type=parameter.annotation, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[args.pop("command")]
    settings_file = args.pop("settings")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("overpaint").setLevel(logging.INFO)
    try:
        settings = load_settings(settings_file) if settings_file else Settings()
        command(
            SparkSession.builder.appName("overpaint").getOrCreate(), settings, **args
        )
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"overpaint: {error}") from error
