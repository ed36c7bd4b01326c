"""Cleaning rules that transform raw catalog rows into silver rows.

Order matters: filter out uncertain rows, deduplicate by hash, and only then validate the image size. If the surviving
row has an invalid size, its hash is therefore excluded from silver entirely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.functions.text import (
    first_list_item,
    normalize_whitespace,
    top_level_dir,
)
from overpaint.operators.joins import lookup_join
from overpaint.operators.ranking import first_per_group
from overpaint.schemas import CATALOG, SILVER, SILVER_ENTRIES
from overpaint.settings import CleaningRules

# Deduplication keeps the first row per hash when sorted by these raw columns, ascending with nulls last.
_SURVIVOR_COLUMNS = (
    "filename",
    "artist",
    "genre",
    "description",
    "width",
    "height",
    "genre_count",
    "subset",
)
_ENTRY_COLUMNS = tuple(
    f"raw_{name}" if name in ("artist", "genre") else name for name in _SURVIVOR_COLUMNS
)


def is_eligible(rules: CleaningRules) -> Column:
    """Check that a row is not in the excluded subset. A null subset evaluates to null, so filters drop the row."""
    return F.col("subset") != rules.excluded_subset


def has_valid_size(rules: CleaningRules) -> Column:
    """Check that the image width and height are both non-null and within bounds."""
    bounds = f"between {rules.min_side} and {rules.max_side}"
    return F.expr(f"(width {bounds} and height {bounds}) is true")


def deduplicate_by_hash(
    catalog: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Keep one eligible raw row per hash, regardless of image size. Null hashes form a single group."""
    sort_order = [F.asc_nulls_last(name) for name in _SURVIVOR_COLUMNS]
    return first_per_group(catalog.filter(is_eligible(rules)), ["phash"], sort_order)


def _with_normalized_labels(catalog: DataFrame) -> DataFrame:
    return catalog.withColumns(
        {
            "style": top_level_dir("filename"),
            "artist": normalize_whitespace("artist"),
            "primary_genre": first_list_item("genre"),
        }
    )


def to_silver_rows(
    deduplicated: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Convert the output of :func:`deduplicate_by_hash` to silver rows, dropping those with an invalid size."""
    return _with_normalized_labels(
        deduplicated.filter(has_valid_size(rules))
    ).selectExpr(*SILVER.names)


def clean_catalog(
    catalog: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Apply the cleaning rules to a raw catalog and return its silver rows."""
    return to_silver_rows(deduplicate_by_hash(catalog, rules), rules)


def _sort_key(columns: tuple[str, ...], prefix: str = "") -> str:
    """Build SQL struct fields that sort by ``columns`` in order, with nulls last."""
    return ", ".join(
        f"{prefix}{name} is null as no_{name}, {prefix}{name} as {name}"
        for name in columns
    )


def get_rejected_rows(
    catalog: DataFrame, row_id: Column, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the rows :func:`clean_catalog` drops, with a ``reason`` and, for duplicates, the survivor's filename.

    ``row_id`` must be unique, even for identical rows, and stable across reads of the catalog.
    """
    flagged = catalog.select(
        *CATALOG.names,
        row_id.alias("row_id"),
        is_eligible(rules).alias("certain"),
        has_valid_size(rules).alias("fits"),
    )
    duplicate_groups = (
        flagged.filter("certain")
        .groupBy("phash")
        .agg(
            F.expr(f"min(struct({_sort_key(_SURVIVOR_COLUMNS)}, row_id)) as best"),
            F.expr("count(*) as copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "phash", "best.row_id as survivor_id", "best.filename as survivor_filename"
        )
    )
    reason = """case when certain is not true then 'subset'
                     when row_id != survivor_id then 'duplicate'
                     when not fits then 'size' end"""
    return (
        lookup_join(flagged, duplicate_groups, ["phash"])
        .selectExpr("*", f"{reason} as reason")
        .filter("reason is not null")
        .selectExpr(
            *CATALOG.names,
            "reason",
            "if(reason = 'duplicate', survivor_filename, null) as survivor_filename",
        )
    )


def build_silver_entries(
    catalog: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Convert eligible rows to entries for the incremental silver layer.

    Entries keep the raw values used to rank duplicates. An entry with an invalid size is soft-deleted (marked
    ``deleted``) because it must still take precedence over lower-ranked rows that arrive later with the same hash.
    """
    extra_columns = {
        "raw_artist": F.col("artist"),
        "raw_genre": F.col("genre"),
        "deleted": ~has_valid_size(rules),
    }
    return _with_normalized_labels(
        catalog.filter(is_eligible(rules)).withColumns(extra_columns)
    ).selectExpr(*SILVER_ENTRIES.names)


def entry_precedence() -> list[Column]:
    """Return the sort order for :func:`build_silver_entries` rows with the same hash, with the row to keep first."""
    return [F.asc_nulls_last(name) for name in _ENTRY_COLUMNS]


def find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming entries (``new``) that outrank the existing entry for their hash (``old``, null for a new hash).

    Both inputs must have one entry per hash.
    """
    new = incoming.selectExpr("phash as new_phash", "struct(*) as new")
    old = existing.selectExpr("phash as old_phash", "struct(*) as old")
    outranks_old = f"struct({_sort_key(_ENTRY_COLUMNS, 'new.')}) < struct({_sort_key(_ENTRY_COLUMNS, 'old.')})"
    return (
        new.join(old, F.expr("new_phash <=> old_phash"), "left")
        .filter(f"old is null or {outranks_old}")
        .select("new", "old")
    )


def build_change_feed(upserts: DataFrame) -> DataFrame:
    """Convert the output of :func:`find_upserts` to inserts, updates and deletes on the ten silver columns."""
    is_unchanged = " and ".join(f"new.{name} <=> old.{name}" for name in SILVER.names)
    change = f"""case when old is null or old.deleted then if(new.deleted, null, 'insert')
                      when new.deleted then 'delete'
                      when not ({is_unchanged}) then 'update' end"""
    return (
        upserts.selectExpr("if(new.deleted, old, new) as entry", f"{change} as change")
        .filter("change is not null")
        .selectExpr(*(f"entry.{name}" for name in SILVER.names), "change")
    )
