"""Model training, hyperparameter tuning, and inference with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overpaint.functions.logits import predicted_class, probabilities, probability
from overpaint.functions.network import Network
from overpaint.operators import runs, scoring
from overpaint.operators.linear_heads import fit_linear_head
from overpaint.operators.pairs import class_targets
from overpaint.plans import (
    evaluation,
    predictions,
    refresh,
    synthesis,
    training,
    tuning,
)
from overpaint.plans.reports import read_report
from overpaint.runtime import scratch_location
from overpaint.schemas import CLASS_TASKS, GOLD, MODEL_WEIGHTS, TASKS
from overpaint.settings import ModelSizes, Settings, SynthesisSettings
from overpaint.sources.metric_log import MetricLog
from overpaint.sources.models import load_model
from overpaint.sources.tables import (
    THUMBNAIL_SIZE,
    read_parquet,
    read_table,
    get_table_location,
    get_table_locations,
    write_parquet,
)

_PROGRESS_COLUMNS = (
    "epoch",
    "train_total as train_loss",
    "val_total as val_loss",
    "improved",
    "stale_epochs",
    "is_best",
)


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_pairs")


def _load_saved_model(spark: SparkSession, data_dir: str) -> Network:
    return load_model(spark, get_table_location(data_dir, "model_weights"))


def _score_held_out(pairs: DataFrame, model: Network) -> DataFrame:
    return scoring.score_features(
        pairs.filter("split in ('val', 'test')").select("id", "split", "features"),
        model,
    )


def fit_hidden_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hidden-layer detector to convergence on the stored features and return its weights."""
    return fit_linear_head(_read_pairs(spark, data_dir), "hidden", units=1).drop(
        "class_idx"
    )


def fit_style_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the style classifier to convergence on the stored features and return its weights."""
    return fit_linear_head(
        _read_pairs(spark, data_dir), "style", units=ModelSizes.style
    )


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four classifiers and score the validation and test pairs with the best checkpoint."""
    pairs = _read_pairs(spark, data_dir)
    model = training.train_heads(pairs, scratch_location(spark, "run"))
    prediction_cols = (
        predicted_class(f"{task}_logits").alias(f"{task}_pred") for task in CLASS_TASKS
    )
    hidden_prob = probability("hidden_logit").alias("hidden_prob")
    return _score_held_out(pairs, model).select(
        "id", "split", *prediction_cols, hidden_prob
    )


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four classifiers for up to 30 epochs and return per-epoch losses and early stopping state."""
    run_location = scratch_location(spark, "run")
    training.train_heads(_read_pairs(spark, data_dir), run_location)
    return training.read_epochs(spark, run_location).selectExpr(*_PROGRESS_COLUMNS)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 hyperparameter trials for the four classifiers and flag the best trial."""
    return tuning.tune_heads(
        _read_pairs(spark, data_dir), scratch_location(spark, "study")
    )


def fit_heatmap_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the heatmap head and predict hidden-layer heatmaps for the validation and test pairs."""
    pairs = _read_pairs(spark, data_dir)
    model = training.train_heatmap_head(pairs, scratch_location(spark, "run"))
    heatmap = probabilities("heatmap_logits").cast("array<float>")
    return _score_held_out(pairs, model).select("id", "split", heatmap.alias("heatmap"))


def finetune_image_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved model on composites with augmentation and mixup, and return per-epoch losses.

    The losses start with the baseline before fine-tuning. The best epoch's row includes the saved checkpoint as a
    flat array of each unit's bias and weights, ordered by layer and unit.
    """
    run_location = scratch_location(spark, "run")
    training.finetune(
        _read_pairs(spark, data_dir),
        get_table_location(data_dir, "model_weights"),
        run_location,
    )
    weights = read_parquet(spark, training.model_location(run_location), MODEL_WEIGHTS)
    sorted_params_sql = "sort_array(collect_list(struct(layer, unit, array_prepend(weights, bias) as numbers))).numbers"
    return training.read_epochs(spark, run_location).select(
        "epoch",
        F.lit(read_report(spark, run_location)["examples"]["val"])
        .cast("long")
        .alias("val_examples"),
        *(F.col(f"{split}_total").alias(f"{split}_loss") for split in ("train", "val")),
        *(F.col(f"val_{task}").alias(f"{task}_loss") for task in TASKS),
        "is_best",
        F.when(
            F.col("is_best"),
            weights.selectExpr(f"flatten({sorted_params_sql})").scalar(),
        ).alias("checkpoint"),
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store each pair's features with the saved encoder, so heads can be fit on any training set."""
    input_locations = get_table_locations(data_dir, "training_pairs", "model_weights")
    features = training.extract_features(
        spark, *input_locations, scratch_location(spark, "features")
    )
    return features.select("id", "split", "features", *class_targets())


def log_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a classifier training run and a fine-tuning run to a copy of the metric log, and return the full log."""
    scratch_dir = scratch_location(spark, "runs")
    pairs = _read_pairs(spark, data_dir)
    metric_log = MetricLog(spark, f"{scratch_dir}/log")
    write_parquet(read_table(spark, data_dir, "run_metrics"), metric_log.location)
    heads_location, finetune_location = (
        f"{scratch_dir}/{job.__name__}"
        for job in (train_with_early_stopping, finetune_image_network)
    )
    training.train_heads(pairs, heads_location, log_location=metric_log.location)
    training.finetune(
        pairs,
        get_table_location(data_dir, "model_weights"),
        finetune_location,
        log_location=metric_log.location,
    )
    job_names = {
        read_report(spark, location)["run_id"]: location.split("/")[-1]
        for location in (heads_location, finetune_location)
    }
    job_name_exprs = (
        F.when(F.col("run_id") == run_id, name) for run_id, name in job_names.items()
    )
    run_metrics = runs.deduplicate_metrics(metric_log.read()).withColumn(
        "job", F.coalesce(*job_name_exprs)
    )
    return run_metrics.select(
        "run_id", "epoch", "metric", "job", "metric_value", "entries"
    )


def tune_on_synthetic_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize a training set from the released works and run 20 fine-tuning trials of the saved model on it."""
    scratch_dir = scratch_location(spark, "study")
    works = read_table(spark, data_dir, "released_works")
    images = read_table(spark, data_dir, "artwork_images")
    synthesis.synthesize(
        works,
        images,
        f"{scratch_dir}/pairs",
        SynthesisSettings(picture_side=THUMBNAIL_SIZE),
    )
    pairs = synthesis.read_training_set(spark, f"{scratch_dir}/pairs")
    return tuning.tune_network(
        pairs, get_table_location(data_dir, "model_weights"), f"{scratch_dir}/trials"
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logits of all five heads for every readable artwork image."""
    return predictions.score_store(
        spark, *get_table_locations(data_dir, "artwork_images", "model_weights")
    )


def screen_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten released works per style that are most likely to contain a hidden layer."""
    works = read_table(spark, data_dir, "released_works")
    images = read_table(spark, data_dir, "artwork_images")
    label_maps = read_table(spark, data_dir, "label_maps")
    return scoring.screen_collection(
        works, images, _load_saved_model(spark, data_dir), label_maps
    )


def predict_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference on each uploaded file with the saved model and write the responses as JSON."""
    input_locations = get_table_locations(
        data_dir, "uploads", "model_weights", "label_maps"
    )
    return predictions.predict_uploads(
        spark, *input_locations, scratch_location(spark, "responses")
    )


def upload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labels and detection result for each uploaded JPEG or PNG, with a heatmap overlay if positive."""
    input_locations = get_table_locations(
        data_dir, "uploads", "model_weights", "label_maps"
    )
    return predictions.write_upload_reports(
        spark, *input_locations, scratch_location(spark, "reports")
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the test pairs and write the report as JSON."""
    input_locations = get_table_locations(data_dir, "model_weights", "training_pairs")
    return evaluation.evaluate(
        spark, *input_locations, scratch_location(spark, "evaluation")
    )


def saliency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saliency map for the saved model's style prediction on each test composite."""
    return scoring.compute_saliency_maps(
        _read_pairs(spark, data_dir).filter("split = 'test'"),
        _load_saved_model(spark, data_dir),
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw catalog to published model and return predictions for the new test pairs."""
    lake = refresh.Lake.at(scratch_location(spark, "lake"))
    input_locations = get_table_locations(data_dir, "artworks", "artwork_images")
    refresh.refresh_everything(
        spark,
        *input_locations,
        lake,
        Settings(synthesis=SynthesisSettings(picture_side=THUMBNAIL_SIZE)),
    )
    gold_row_count = (
        F.lit(read_parquet(spark, lake.gold, GOLD).count())
        .cast("long")
        .alias("gold_rows")
    )
    prediction_cols = (F.col(task).alias(f"predicted_{task}") for task in CLASS_TASKS)
    return refresh.predict_test_pairs(spark, lake).select(
        "id", gold_row_count, "top_source", "hidden_source", *prediction_cols
    )
