"""Tests for the raw, bronze, silver and gold layers, including their reports and exports."""

import csv
import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from overpaint.operators.deliveries import parse_delivery_lines
from overpaint.plans import bronze, gold, landing, silver
from overpaint.plans.reports import read_report
from overpaint.queries import catalog, catalog_sql, streams
from overpaint.schemas import CATALOG, GOLD, LABEL_COLUMNS, MANIFEST
from overpaint.settings import GoldSettings
from overpaint.sources import exports
from overpaint.sources.files import encode_storage_path
from overpaint.sources.tables import read_table, get_table_location
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_by_key,
    collect_rows,
    run_sql,
    session_settings,
    read_rows,
    write_table,
)


def make_delivery(delivery_id, path, day, content):
    return {
        "delivery_id": delivery_id,
        "path": path,
        "delivered_at": datetime(2025, 3, day, tzinfo=UTC),
        "content": content,
    }


def make_artwork(filename, phash, width=500, subset="train"):
    return {
        "filename": filename,
        "artist": "bo",
        "phash": phash,
        "width": width,
        "height": 500,
        "subset": subset,
    }


def test_landing_overwrites_older_versions_only(spark, tmp_path):
    def land_and_read(*deliveries):
        landing.land_files(make_df(spark, "catalog_files", deliveries), str(tmp_path))
        return [
            (row.delivery_id, bytes(row.content), row.replaced)
            for row in landing.read_landed(spark, str(tmp_path)).collect()
        ]

    first_batch = [
        make_delivery(1, "a/b.csv", 5, "é\r\n"),
        make_delivery(2, "a/b.csv", 9, None),
        make_delivery(3, "lost.csv", 1, None),
    ]
    assert (
        land_and_read(*first_batch)
        == land_and_read(*first_batch)
        == [(1, "é\r\n".encode(), 0)]
    )
    assert read_report(spark, str(tmp_path))["missing_files"] == 2
    assert land_and_read(make_delivery(4, "a/b.csv", 4, "late and older")) == [
        (1, "é\r\n".encode(), 1)
    ]
    assert land_and_read(make_delivery(5, "a/b.csv", 5, "")) == [(5, b"", 2)]
    assert (tmp_path / "files" / "a" / "b.csv").read_bytes() == b""


@given(st.lists(st.text("a./%_-2E", max_size=6), unique=True, min_size=2, max_size=30))
def test_encoded_paths_stay_under_root_and_never_collide(paths):
    encoded_paths = [encode_storage_path(path) for path in paths]
    assert len(set(encoded_paths)) == len(paths)
    assert all(
        segment and segment[0] not in "._"
        for path in encoded_paths
        for segment in path.split("/")
    )


def test_landing_preserves_plain_paths_and_handles_file_directory_collisions(
    spark, tmp_path
):
    batches = [["README", "v1.2/a.csv", "x", "x/y"], ["README/inner.csv", "v1.2"]]
    for batch_no, paths in enumerate(batches):
        deliveries = [
            make_delivery(10 * batch_no + i, path, 1, path)
            for i, path in enumerate(paths)
        ]
        landing.land_files(make_df(spark, "catalog_files", deliveries), str(tmp_path))
    landed = {
        row.path: bytes(row.content).decode()
        for row in landing.read_landed(spark, str(tmp_path)).collect()
    }
    assert landed == {path: path for paths in batches for path in paths}
    assert all(
        (tmp_path / "files" / path).read_text() == path
        for path in ("README", "v1.2/a.csv")
    )


def test_malformed_quoting_preserves_field_content(spark, tmp_path):
    # Synthetic records with malformed quoting.
    lines = [
        ",".join(CATALOG.names),
        'a.jpg,bo,[],"Untitled" study,h1,500,500,0,train',
        'b.jpg,bo,[],"open title,h2,500,500,0,train',
        'c.jpg,bo,[],"so ""it"" is, ok",h3,"500,500,0,train',
    ]
    write_table(
        tmp_path, "catalog_files", [make_delivery(1, "a.csv", 1, "\n".join(lines))]
    )
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    for bronze_df in (
        catalog.bronze_ingest(spark, str(tmp_path)),
        streams.stream_bronze_ingest(spark, str(tmp_path)),
        bronze.ingest_csv(
            spark,
            str(tmp_path / "export.csv"),
            str(tmp_path / "bronze"),
            one_record_per_line=True,
        ),
    ):
        actual = [
            tuple(row)
            for row in bronze_df.orderBy("filename")
            .select("description", "width")
            .collect()
        ]
        assert actual == [
            ('"Untitled" study', 500),
            ('"open title', 500),
            ('so "it" is, ok', None),
        ]
    (malformed,) = catalog.csv_malformed_records(spark, str(tmp_path)).collect()
    assert (malformed.line_no, malformed.reason) == (4, "bad_integer")


def test_large_csv_with_one_record_per_line_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "header\n" + "".join(f"{i}.jpg,bo\n" for i in range(2000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        catalog_df = exports.read_catalog_text(
            spark, str(tmp_path / "export.csv"), one_record_per_line=True
        )
        filenames, partition_ids = zip(
            *catalog_df.selectExpr("filename", "spark_partition_id()").collect()
        )
    assert (
        sorted(filenames) == sorted(f"{i}.jpg" for i in range(2000))
        and len(set(partition_ids)) > 3
    )


def test_parsed_fields_match_python_csv_reader_including_long_lines(spark, odd_dir):
    large_delivery = make_delivery(
        -1, "huge.csv", 1, 'header\nx,"' + 'a,""b"" ' * 200_000 + '",z'
    )
    csv.field_size_limit(len(large_delivery["content"]))
    lines = collect_rows(
        parse_delivery_lines(
            make_df(
                spark,
                "catalog_files",
                [*read_rows(odd_dir, "catalog_files"), large_delivery],
            )
        )
    )
    assert len(lines) > 500
    assert all(
        [line["fields"]] == list(csv.reader([line["line_text"]]))
        for line in lines
        if line["line_no"] > 1
    )


def test_bronze_ingests_all_current_records_with_same_lineage_metadata(spark, any_dir):
    bronze_df = catalog.bronze_ingest(spark, any_dir)
    assert_matches_sql(
        bronze_df.select(*CATALOG.names), catalog_sql.CURRENT_RECORDS, any_dir
    )
    rows = collect_rows(bronze_df)
    assert all(
        row["styles"] == (row["filename"] and row["filename"].split("/")[0])
        for row in rows
    )
    ((timestamp, source, version, ingestion_id),) = {
        tuple(row.values())[-4:] for row in rows
    }
    assert (source, version, len(ingestion_id)) == ("art-catalog", "1.0", 8)
    assert (
        timedelta(0)
        < datetime.now(UTC) - datetime.fromisoformat(timestamp)
        < timedelta(minutes=10)
    )


def test_bronze_ingest_from_raw_reports_quality_issues_without_failing(
    spark, odd_dir, tmp_path
):
    landing.land_files(
        read_table(spark, odd_dir, "catalog_files"), str(tmp_path / "raw")
    )
    bronze_df = bronze.ingest_deliveries(
        spark, str(tmp_path / "raw"), str(tmp_path / "bronze")
    )
    records = run_sql(catalog_sql.CURRENT_RECORDS, odd_dir)
    assert_same_rows(collect_rows(bronze_df.select(*CATALOG.names)), records)

    report = json.loads((tmp_path / "bronze_audit" / "report.json").read_text())
    null_counts = Counter(
        name for record in records for name, value in record.items() if value is None
    )
    assert report["ingestion_id"] == bronze_df.first().ingestion_id
    assert report["record_count"] == len(records)
    assert report["data_quality"]["null_counts"] == null_counts
    assert report["required_column_violations"].keys() == {
        "filename",
        "artist",
        "phash",
        "width",
        "height",
        "subset",
    }
    header_findings = run_sql(
        f"from ({catalog_sql.HEADER_FINDINGS}) semi join ({catalog_sql.LANDED_FILES}) using (delivery_id)",
        odd_dir,
    )
    incomplete_header_count = sum(
        bool(row["missing_columns"]) for row in header_findings
    )
    assert (
        report["schema_validation"]["files_with_missing_columns"]
        == incomplete_header_count
        > 0
    )


def test_bronze_ingest_from_external_csv_reports_schema_mismatches(spark, tmp_path):
    header = "filename,Artist,genre,description,phash,width,height,genre_count,subset"
    (tmp_path / "works.csv").write_bytes(
        f'{header}\r\na/1.jpg,bo,,"say ""so"", twice",h,oops,300,1,train\r\n'.encode()
    )
    row = bronze.ingest_csv(
        spark, str(tmp_path / "works.csv"), str(tmp_path / "bronze")
    ).first()
    assert row[:10] == (
        "a/1.jpg",
        "bo",
        None,
        'say "so", twice',
        "h",
        None,
        300,
        1,
        "train",
        "a",
    )
    assert json.loads((tmp_path / "bronze_audit" / "report.json").read_text())[
        "schema_validation"
    ] == {
        "schema_valid": False,
        "missing_columns": ["artist"],
        "mistyped_columns": ["width"],
        "unexpected_columns": ["Artist"],
    }


def test_csv_round_trip_preserves_values_except_empty_strings(spark, odd_dir, tmp_path):
    # Synthetic edge cases, each of which some CSV dialect would alter.
    edge_cases = ["\r", "a\r", "\r\n", "     ", " ", "\t", "\x00", "﻿a"]
    edge_cases += ["#", ",", '"', '""', 'a"', '"a', '\\"', "\\", "null"]
    rows = [
        dict.fromkeys(CATALOG.names) | {"filename": text, "subset": text}
        for text in edge_cases
    ]
    rows += read_rows(odd_dir, "artworks")
    exports.write_csv(make_df(spark, "artworks", rows), str(tmp_path))
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(
        collect_rows(exports.read_csv(spark, str(tmp_path), CATALOG)), expected
    )


def test_read_manifest_accepts_json_array(spark, odd_dir, tmp_path):
    entries = [
        {name: pair[name] for name in MANIFEST.names}
        for pair in read_rows(odd_dir, "training_pairs")
    ]
    (tmp_path / "manifest.json").write_text("\n" + json.dumps(entries, indent=2))
    assert_same_rows(
        collect_rows(exports.read_manifest(spark, str(tmp_path / "manifest.json"))),
        entries,
    )


def test_silver_reports_cleaning_counts_and_overwrites_output(
    spark, odd_dir, data_dir, tmp_path
):
    silver.build_silver(spark, get_table_location(data_dir, "artworks"), str(tmp_path))
    assert_matches_sql(
        silver.build_silver(
            spark, get_table_location(odd_dir, "artworks"), str(tmp_path)
        ),
        catalog_sql.SILVER,
        odd_dir,
    )
    assert [read_report(spark, str(tmp_path))] == run_sql(
        catalog_sql.CLEANING_COUNTS, odd_dir
    )


def test_silver_table_refresh_is_idempotent_and_validates_source_schema(spark, odd_dir):
    read_table(spark, odd_dir, "artworks").write.saveAsTable(
        "bronze_works", mode="overwrite"
    )
    first_result = silver.refresh_silver_table(spark, "bronze_works", "silver_works")
    assert (
        silver.refresh_silver_table(spark, "bronze_works", "silver_works")
        == first_result
    )
    assert_matches_sql(spark.table("silver_works"), catalog_sql.SILVER, odd_dir)
    with pytest.raises(ValueError, match=r"'missing_columns': \['genre'\]"):
        silver.refresh_silver_table(spark, "silver_works", "other")


def test_merge_upserts_deletes_and_deduplicates_against_filtered_out_rows(
    spark, tmp_path
):
    def merge(*rows):
        changes_df = silver.merge_into_silver(
            make_df(spark, "artworks", rows), str(tmp_path)
        )
        return {(row.filename, row.change) for row in changes_df.collect()}

    assert merge(
        make_artwork("m", "1"), make_artwork("m", None), make_artwork("c", "3", width=1)
    ) == {("m", "insert")}
    duplicates = [
        make_artwork("a", "1"),
        make_artwork("a", None, width=1),
        make_artwork("d", "3"),
        make_artwork("0", "1", subset=None),
    ]
    assert merge(*duplicates) == {("a", "update"), ("m", "delete")}
    assert merge(*duplicates) == set()
    assert merge(make_artwork("b", "3"), make_artwork("b", None)) == {("b", "insert")}
    silver_rows = silver.read_silver(spark, str(tmp_path)).collect()
    assert {(row.filename, row.phash) for row in silver_rows} == {
        ("a", "1"),
        ("b", "3"),
    }


def assert_gold_matches_silver(rows, data_dir, max_per_style):
    silver_by_phash = {
        row["phash"]: row for row in run_sql(catalog_sql.SILVER, data_dir)
    }
    assert all(
        row[name] == silver_by_phash[row["phash"]][name]
        for row in rows
        for name in GOLD.names[:9]
    )
    style_counts = Counter(work["style"] for work in silver_by_phash.values())
    assert Counter(row["style"] for row in rows) == {
        style: min(size, max_per_style) for style, size in style_counts.items()
    }
    for task, column in LABEL_COLUMNS.items():
        label_counts = Counter(row[column] for row in rows)
        labels = sorted(
            (
                label
                for label in label_counts
                if task != "artist" or label_counts[label] >= 10
            ),
            key=lambda label: (label is not None, label),
        )
        label_to_idx = {label: idx for idx, label in enumerate(labels)}
        assert all(
            row[f"{task}_idx"] == label_to_idx.get(row[column], -1) for row in rows
        )
    split_counts = Counter((row["style"], row["split"]) for row in rows)
    for style, size in Counter(row["style"] for row in rows).items():
        for split, fraction in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
            assert (
                abs(split_counts[style, split] - fraction * size)
                <= 4 * math.sqrt(fraction * (1 - fraction) * size) + 2
            )


def test_gold_is_capped_encoded_and_split(spark, large_dir):
    assert_gold_matches_silver(
        list(collect_by_key(catalog.gold_build(spark, large_dir), "phash").values()),
        large_dir,
        3000,
    )


def test_gold_and_exports_match_for_rebuilt_and_incremental_silver(
    spark, odd_dir, tmp_path, nothing_is_small
):
    settings = GoldSettings(max_per_style=12)
    silver.build_silver(
        spark, get_table_location(odd_dir, "artworks"), str(tmp_path / "rebuilt")
    )
    silver.append_to_silver(
        read_table(spark, odd_dir, "artworks").repartition(5), str(tmp_path / "merged")
    )
    rows = collect_rows(
        gold.build_gold(
            spark, str(tmp_path / "rebuilt"), str(tmp_path / "gold"), settings
        )
    )
    assert_gold_matches_silver(rows, odd_dir, 12)
    assert_same_rows(
        collect_rows(
            gold.build_gold(
                spark, str(tmp_path / "merged"), str(tmp_path / "gold"), settings
            )
        ),
        rows,
    )
    report = read_report(spark, str(tmp_path / "gold"))
    assert report["rows_without_artist_index"] == sum(
        row["artist_idx"] < 0 for row in rows
    )

    def read_export(name):
        return [
            row
            for part_file in (tmp_path / "gold_labels" / name).glob("*.csv")
            for row in csv.DictReader(part_file.open(newline=""))
        ]

    expected_csv_rows = [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    assert_same_rows(read_export("works"), expected_csv_rows)
    expected_genres = {
        (row["primary_genre"], row["genre_idx"]) for row in expected_csv_rows
    }
    assert {
        (row["genre"], row["genre_idx"]) for row in read_export("genre_vocabulary")
    } == expected_genres
