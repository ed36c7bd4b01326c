"""Small test cases with hand-computed results that verify the business rules independently of the reference SQL."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from overpaint.functions.text import fill_template, format_fixed_point
from overpaint.operators import (
    audit,
    cleaning,
    labels,
    losses,
    metrics,
    pairs,
    prompts,
    runs,
)
from overpaint.settings import BlendSettings
from overpaint.sources.tables import read_table, physical_row_id
from tests.support import make_df, collect_by_key, write_table

COLUMNS = ("filename", "artist", "genre", "phash", "width", "height", "subset")
CATALOG_ROWS_AND_OUTCOMES = [
    (
        (
            "Pop_Art/a.jpg",
            " ann  lee ",
            "['Pop Art', 'Dada']",
            "h1",
            200,
            10_000,
            "train",
        ),
        None,
    ),
    (("Pop_Art/b.jpg", "bo", "['Pop Art']", "h1", 500, 500, "test"), "duplicate"),
    (
        ("Cubism/c.jpg", "bo", "['Cubism']", "h2", 500, 500, "uncertain artist"),
        "subset",
    ),
    (("Cubism/d.jpg", "\tbo", "[]", "h2", 500, 500, "train"), None),
    (("Cubism/e.jpg", "cy", "['Cubism']", "h3", 199, 500, "train"), "size"),
    (("Cubism/f.jpg", "cy", "['Cubism']", "h3", 500, 500, "train"), "duplicate"),
    (("Cubism/g.jpg", "cy", "['Cubism']", "h4", 500, 500, None), "subset"),
    (("Cubism/h.jpg", "cy", "['Cubism']", "h5", None, 500, "train"), "size"),
    (("Cubism/i.jpg", "cy", "['Cubism']", "h6", 500, 10_001, "train"), "size"),
    (("j.jpg", None, None, None, 500, 500, "train"), None),
    (("k.jpg", "di", "['Dada']", None, 500, 500, "train"), "duplicate"),
]


@pytest.fixture
def catalog(spark, tmp_path):
    write_table(
        tmp_path,
        "artworks",
        [dict(zip(COLUMNS, row)) for row, _ in CATALOG_ROWS_AND_OUTCOMES],
    )
    return read_table(spark, str(tmp_path), "artworks")


def test_cleaning_normalizes_valid_rows_and_reports_rejections(catalog):
    assert {row[:4] for row in cleaning.clean_catalog(catalog).collect()} == {
        ("Pop_Art/a.jpg", "Pop_Art", "ann lee", "Pop Art"),
        ("Cubism/d.jpg", "Cubism", " bo", ""),
        ("j.jpg", "j.jpg", None, None),
    }
    rejected = collect_by_key(
        cleaning.get_rejected_rows(catalog, physical_row_id()), "filename"
    )
    expected_reasons = {
        row[0]: reason for row, reason in CATALOG_ROWS_AND_OUTCOMES if reason
    }
    assert {
        filename: row["reason"] for filename, row in rejected.items()
    } == expected_reasons
    assert rejected["Cubism/f.jpg"]["survivor_filename"] == "Cubism/e.jpg"


def test_audit_reports_quality_metrics_and_null_counts(catalog):
    report = audit.build_quality_report(catalog).first()
    assert (
        report.record_count,
        report.unique_phash_count,
        report.unique_artists,
        report.avg_width,
    ) == (11, 7, 5, 440)
    violations = {
        row.column_name: row.null_rows
        for row in audit.null_counts(catalog).filter("required").collect()
    }
    assert violations == {"artist": 1, "phash": 2, "width": 1, "subset": 1}


def test_label_encoding_requires_ten_works_per_artist_and_sorts_nulls_first(spark):
    works_df = make_df(
        spark,
        "released_works",
        [{"style": "a", "artist": "nine"}] * 9 + [{"artist": "ten"}] * 10,
    )
    works_df = works_df.select("style", "artist", "primary_genre")
    encoded_df = labels.encode_labels(
        works_df, labels.build_vocabularies(works_df)
    ).select("artist", "style_idx", "artist_idx")
    assert set(encoded_df.collect()) == {("nine", 1, -1), ("ten", 0, 0)}


@pytest.mark.parametrize(
    ("alpha", "value", "mask"),
    [(0.75, 175, 255), (0.85, 185, 0), (0.875, 187, 0), (1, 195, 0)],
)
def test_alpha_blending(spark, alpha, value, mask):
    pair_df = spark.sql(
        f"select 0L as id, {alpha}D as opacity, X'C8C8C8' as top_pixels, X'646464' as hidden_pixels"
    )
    row = pairs.render_composites(
        pair_df, 1, BlendSettings(unevenness=0, grain=0)
    ).first()
    assert (list(row.composite_pixels), list(row.mask_pixels)) == ([value] * 3, [mask])


def test_weighted_f1_and_auc_with_tied_scores(spark):
    predictions_df = spark.sql(
        """select *, 0 as style_idx, -1 as artist_target, 0 as artist_idx, 0 as genre_target, 0 as genre_idx
           from values (0, 0.9F, 1), (0, 0.5F, 1), (0, 0.5F, 0), (1, 0F, 0)
           as outcomes(style_target, hidden_logit, hidden_target)"""
    )
    report_df = metrics.evaluation_report(
        predictions_df.withColumn("split", F.lit("test")), ["split"]
    )
    report = {row.metric: row.metric_value for row in report_df.collect()}
    expected_class_metrics = {
        "style_accuracy": 0.75,
        "style_f1": 9 / 14,
        "genre_accuracy": 1,
        "genre_f1": 1,
    }
    assert report == pytest.approx(
        expected_class_metrics | {"hidden_accuracy": 0.75, "hidden_auc": 0.875}
    )


def test_per_example_losses(spark):
    example = {"score_id": 0, "hidden_logit": -1000.0, "hidden_target": 1}
    example |= {"heatmap_logits": [0.0] * 4, "heatmap_target": [1.0, 1.0, 0.0, 0.0]}
    for task, target in (("style", 0), ("artist", -1), ("genre", 1)):
        example |= {f"{task}_logits": [2.0, 0.0, 0.0], f"{task}_target": target}
    row = losses.example_losses(make_df(spark, "scored_examples", [example])).first()
    assert row[1:] == pytest.approx(
        (0.372878, None, 2.172878, 1000, math.log(2) + 0.5, 0.5), abs=1e-6
    )


def test_early_stopping_requires_strict_improvement_and_ignores_epochs_after_stop(
    spark,
):
    base_row = {
        "run_id": 1,
        "metric": "val_total",
        "logged_at": datetime(2025, 3, 1, tzinfo=UTC),
    }
    metric_rows = [
        base_row | {"epoch": epoch, "metric_value": loss}
        for epoch, loss in enumerate([3, 2, 2, 2.5, 1], 1)
    ]
    status_df = runs.early_stopping(
        runs.validation_losses(make_df(spark, "run_metrics", metric_rows)), patience=2
    )
    assert status_df.collect() == [(1, 2, 2.0, 4, 4, True)]


def test_text_and_number_formatting(spark):
    prediction_df = spark.sql(
        "select 'unknown' as artist, 'Pop {genre} %s' as style, 'unknown' as genre"
    )
    formatted_cols = (
        format_fixed_point(F.lit(number), 2) for number in (0.125, 0.375, -0.001)
    )
    row = prediction_df.select(
        prompts.query_text(),
        fill_template("{style}: 5%", style="style"),
        *formatted_cols,
    ).first()
    assert row == (
        "Pop {genre} %s unknown",
        "Pop {genre} %s: 5%",
        "0.12",
        "0.38",
        "-0.00",
    )
