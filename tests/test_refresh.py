"""Tests for the resumable refresh pipelines."""

import dataclasses
from collections import Counter

import pytest

from overpaint.plans import gold, refresh
from overpaint.plans.stages import Stage, run_stages
from overpaint.queries import catalog, catalog_sql, models
from overpaint.schemas import EVALUATION
from overpaint.settings import (
    GoldSettings,
    Settings,
    SynthesisSettings,
    TrainingSettings,
)
from overpaint.sources import exports
from overpaint.sources.tables import get_table_location, get_table_locations
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    read_rows,
    write_table,
)


class FlakyJob:
    """A job that fails a given number of times before it succeeds."""

    def __init__(self, failures=0):
        self.failures, self.calls = failures, 0

    def __call__(self, *_):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("the store is unreachable")


def test_stage_is_retried_once_and_resume_skips_completed_stages(spark, tmp_path):
    jobs = {"a": FlakyJob(1), "b": FlakyJob(2), "c": FlakyJob()}
    stages = [Stage(name, job) for name, job in jobs.items()]
    with pytest.raises(OSError):
        run_stages(spark, str(tmp_path), stages)
    assert [job.calls for job in jobs.values()] == [2, 2, 0]
    assert run_stages(spark, str(tmp_path), stages) == ["b", "c"]
    assert run_stages(spark, str(tmp_path), stages) == []
    assert run_stages(spark, str(tmp_path), stages, resume=False) == ["a", "b", "c"]


def test_stages_are_invalidated_by_changed_input_or_settings_or_failed_rerun(
    spark, tmp_path
):
    a, b, c = (Stage(name, FlakyJob()) for name in "abc")
    run_stages(spark, str(tmp_path), [a, b, c])
    assert run_stages(spark, str(tmp_path), [a, b, c], only="b") == ["b"]
    assert run_stages(spark, str(tmp_path), [a, b, c]) == ["c"]
    with pytest.raises(OSError):
        run_stages(spark, str(tmp_path), [a, Stage("b", FlakyJob(2)), c], only="b")
    assert run_stages(spark, str(tmp_path), [a, b, c]) == ["b", "c"]
    assert run_stages(
        spark,
        str(tmp_path),
        [a, b, dataclasses.replace(c, settings=GoldSettings(seed=1))],
    ) == ["c"]
    with pytest.raises(ValueError, match="No stage"):
        run_stages(spark, str(tmp_path), [a, b, c], only="d")


def test_style_row_counts_reconcile_across_layers(spark, any_dir, tmp_path):
    bronze_rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in read_rows(any_dir, "artworks")
    ]
    write_table(tmp_path, "artworks", bronze_rows)

    def count_by_style(rows):
        return Counter(
            row["filename"] and row["filename"].split("/")[0] for row in rows
        )

    rejected_rows = run_sql(catalog_sql.REJECTED_ROWS, tmp_path)
    rejected_counts = {
        reason: count_by_style(row for row in rejected_rows if row["reason"] == reason)
        for reason in ("subset", "duplicate", "size")
    }
    silver_styles = sorted(
        count_by_style(run_sql(catalog_sql.SILVER, tmp_path)),
        key=lambda style: (style is not None, style),
    )
    rows = collect_by_key(catalog.medallion_refresh(spark, any_dir), "style")
    assert {style: row["bronze_rows"] for style, row in rows.items()} == count_by_style(
        bronze_rows
    )
    for style, row in rows.items():
        assert (
            row["certain_rows"] == row["bronze_rows"] - rejected_counts["subset"][style]
        )
        assert (
            row["deduplicated_rows"]
            == row["certain_rows"] - rejected_counts["duplicate"][style]
        )
        assert (
            row["silver_rows"]
            == row["deduplicated_rows"] - rejected_counts["size"][style]
        )
        assert row["gold_rows"] == min(row["silver_rows"], 3000)
        assert (
            row["gold_rows"] == row["train_rows"] + row["val_rows"] + row["test_rows"]
        )
        assert row["style_idx"] == (
            silver_styles.index(style) if style in silver_styles else None
        )


def test_resumed_refresh_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    lake = refresh.Lake.at(str(tmp_path))
    source = get_table_location(odd_dir, "artworks")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(exports, "write_labels", FlakyJob(2))
        refresh.refresh_catalog(spark, source, lake)
    assert refresh.refresh_catalog(spark, source, lake) == ["gold"]
    assert_same_rows(
        collect_rows(refresh.build_style_funnel(spark, lake)),
        collect_rows(catalog.medallion_refresh(spark, odd_dir)),
    )


def test_model_is_published_only_after_evaluation(
    spark, data_dir, tmp_path, monkeypatch
):
    lake = refresh.Lake.at(str(tmp_path))
    inputs = get_table_locations(data_dir, "artworks", "artwork_images")
    settings = Settings(
        synthesis=SynthesisSettings(pairs=300, picture_side=8),
        picture_training=TrainingSettings(epochs=2),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(exports, "store_json", FlakyJob(2))
        refresh.refresh_everything(spark, *inputs, lake, settings)
    assert not (tmp_path / "published").exists()

    assert refresh.refresh_everything(spark, *inputs, lake, settings) == [
        "evaluation",
        "publication",
    ]
    published_path, trained_path = (
        tmp_path / directory / "model.parquet"
        for directory in ("published", "training")
    )
    assert published_path.read_bytes() == trained_path.read_bytes()
    assert (
        collect_by_key(exports.read_json(spark, lake.evaluation, EVALUATION), "metric")[
            "style_accuracy"
        ]["examples"]
        == 30
    )
    test_filenames = {
        row.filename
        for row in gold.read_works(spark, lake.labels)
        .filter("split = 'test'")
        .collect()
    }
    assert all(
        {row.top_source, row.hidden_source} <= test_filenames
        for row in refresh.predict_test_pairs(spark, lake).collect()
    )


def test_full_refresh_model_beats_majority_style_baseline_on_test_split(
    spark, large_dir
):
    rows = collect_by_key(models.full_refresh(spark, large_dir), "id")
    (gold_count,) = {row["gold_rows"] for row in rows.values()}
    pair_count = 4 * gold_count
    assert sorted(rows) == list(
        range(pair_count * 8 // 10 + pair_count // 10, pair_count)
    )
    styles = [row["top_source"].split("/")[0] for row in rows.values()]
    correct_count = sum(
        row["predicted_style"] == style for row, style in zip(rows.values(), styles)
    )
    assert correct_count / len(rows) >= max(Counter(styles).values()) / len(rows) + 0.15
