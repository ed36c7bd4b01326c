"""Training dataset queries: sampling, rendering, auditing, exporting and preprocessing image pairs."""

from pyspark.sql import DataFrame, SparkSession

from overpaint.functions.pictures import is_valid_image
from overpaint.operators import augment, examples, pairs, pictures, sampling
from overpaint.plans import synthesis
from overpaint.plans.pictures import export_training_set
from overpaint.plans.reports import report_skipped
from overpaint.runtime import scratch_location
from overpaint.schemas import MANIFEST
from overpaint.settings import SynthesisSettings
from overpaint.sources import exports
from overpaint.sources.tables import THUMBNAIL_SIZE, read_table

_SYNTHESIS_SETTINGS = SynthesisSettings(picture_side=THUMBNAIL_SIZE)
_RERENDER_SIDE = 24


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_pairs")


def _read_release_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "released_works"), read_table(
        spark, data_dir, "artwork_images"
    )


def _log_skipped_pairs(pairs_df: DataFrame) -> DataFrame:
    report_skipped(
        pairs_df,
        is_valid_image("composite", "mask_image"),
        "id",
        "pairs with an unreadable picture",
    )
    return pairs_df


def picture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every split has enough valid images before synthesis."""
    return pairs.picture_coverage(
        *_read_release_and_store(spark, data_dir), _SYNTHESIS_SETTINGS
    )


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample four pairs per released work, pairing only works from the same split."""
    return synthesis.draw_manifest(
        *_read_release_and_store(spark, data_dir), _SYNTHESIS_SETTINGS
    )


def synthetic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and write the pairs from :func:`sample_pairs`, and return each with its four images."""
    location = scratch_location(spark, "synthetic")
    synthesis.synthesize(
        *_read_release_and_store(spark, data_dir), location, _SYNTHESIS_SETTINGS
    )
    return synthesis.read_training_set(spark, location).selectExpr(
        *MANIFEST.names,
        "top_image.data as top_pixels",
        "hidden_image.data as hidden_pixels",
        "composite.data as composite_pixels",
        "mask_image.data as mask_pixels",
    )


def rerender_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-render the existing pairs from their source images at a higher resolution and without noise."""
    return synthesis.rerender(
        _read_pairs(spark, data_dir),
        read_table(spark, data_dir, "artwork_images"),
        _RERENDER_SIDE,
    )


def pair_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs that leak data across splits or are inconsistent with the release."""
    return pairs.audit_leakage(
        _read_pairs(spark, data_dir), read_table(spark, data_dir, "released_works")
    )


def mask_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mask coverage, since all-white and all-black masks give the model no localization signal."""
    return pictures.mask_coverage(_read_pairs(spark, data_dir))


def manifest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest as JSON, read it back, and return each pair's file paths and targets."""
    location = scratch_location(spark, "manifest")
    exports.write_manifest(_read_pairs(spark, data_dir), location)
    manifest_df = exports.read_manifest(spark, location)
    return manifest_df.select(
        "id",
        "split",
        "top_source",
        "alpha",
        *pairs.file_paths(),
        *pairs.class_targets(),
    )


def jpeg_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pairs as JPEG composites and PNG masks for directory-based loaders, and list the files."""
    return export_training_set(
        _read_pairs(spark, data_dir), scratch_location(spark, "export")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the pairs to batches of 32 for two epochs."""
    return sampling.assign_batches(_read_pairs(spark, data_dir), epochs=2)


def augment_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly crop each training composite and resize it to the model's input size."""
    return augment.augment(_read_pairs(spark, data_dir), [augment.crop(THUMBNAIL_SIZE)])


def augment_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly flip about half of the training composites."""
    return augment.augment(_read_pairs(spark, data_dir), [augment.flip()])


def augment_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply color jitter to each training composite."""
    return augment.augment(_read_pairs(spark, data_dir), [augment.color()])


def augment_affine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a small rotation and translation to each training composite."""
    return augment.augment(_read_pairs(spark, data_dir), [augment.affine()])


def augment_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training composites and apply random erasing to about a quarter of them."""
    return augment.augment(_read_pairs(spark, data_dir), [augment.erase()])


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare one epoch of augmented training examples."""
    train_df = _log_skipped_pairs(
        _read_pairs(spark, data_dir).filter("split = 'train'")
    )
    return examples.build_training_examples(train_df, THUMBNAIL_SIZE)


def evaluation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the validation and test examples."""
    holdout_df = _log_skipped_pairs(
        _read_pairs(spark, data_dir).filter("split in ('val', 'test')")
    )
    return examples.build_evaluation_examples(holdout_df, THUMBNAIL_SIZE)


def mixup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mixup to each training example using a partner from the same batch, keeping the targets of both."""
    return examples.build_mixup_batches(
        _read_pairs(spark, data_dir).filter("split = 'train'"), THUMBNAIL_SIZE
    )
