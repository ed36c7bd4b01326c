"""Parse delivered CSV files (one file per row) into catalog records and validate them against the catalog schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.functions.text import split_csv_line, parse_strict_int
from overpaint.operators.ranking import first_per_group
from overpaint.runtime import fits_broadcast, materialize, spread
from overpaint.schemas import CATALOG, CATALOG_INTEGERS, CATALOG_REQUIRED

_HEADER_LINE_PATTERN = "\\A\ufeff?([^\\n]*?)(\\r?\\n|\\z)"
_HEADER_CHECK_COLUMNS = ("missing_columns", "unexpected_columns", "in_order")


def get_latest_per_path(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path, with ties broken by the highest delivery id."""
    return first_per_group(
        deliveries, ["path"], [F.desc("delivered_at"), F.desc("delivery_id")]
    )


def get_current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the current version of each file. A delivery with null content does not supersede an earlier one.

    Versions are compared on metadata only, so contents are not shuffled as long as the superseded ids can be broadcast.
    """
    with_content = deliveries.filter("content is not null")
    versions = with_content.select("delivery_id", "path", "delivered_at")
    superseded = versions.join(
        get_latest_per_path(versions), "delivery_id", "left_anti"
    ).select("delivery_id")
    # Materialize so the broadcast decision uses the size of the superseded ids, not the estimate for all versions.
    superseded = superseded if fits_broadcast(superseded) else materialize(superseded)
    return with_content.join(superseded, "delivery_id", "left_anti")


def parse_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Parse each delivered file into one row for the header (``line_no`` 1) and one per non-blank line.

    Each row has ``line_text``, ``fields``, the nine catalog columns (mapped by position, regardless of the header)
    and the validation columns that :func:`check_headers` aggregates. Catalyst prunes any the caller does not use.
    """
    expected_header = "array({})".format(
        ", ".join(f"'{name}'" for name in CATALOG.names)
    )
    lines = (
        deliveries.filter("content is not null")
        .withColumn("header", F.regexp_extract("content", _HEADER_LINE_PATTERN, 1))
        .withColumn("header", split_csv_line("header"))
        .selectExpr(
            "delivery_id",
            "path",
            "content",
            f"array_join(array_except({expected_header}, header), ',') as missing_columns",
            f"array_join(filter(header, name -> not array_contains({expected_header}, name)), ',') as unexpected_columns",
            f"slice(header, 1, {len(CATALOG)}) = {expected_header} as in_order",
            *(
                f"int(array_position(header, '{name}')) - 1 as {name}_at"
                for name in CATALOG_INTEGERS
            ),
        )
        .selectExpr(
            "*", r"posexplode(split(content, r'\r?\n')) as (line_index, line_text)"
        )
        .drop("content")
        .filter("line_index = 0 or trim(line_text) != ''")
    )
    # Wrap the split in a generator (explode) so it runs once per line, however many downstream filters use the fields.
    tokenized = spread(lines, "delivery_id", "line_index").withColumn(
        "fields", F.explode(F.array(split_csv_line("line_text")))
    )
    catalog_columns = [
        (
            parse_strict_int(f"get(fields, {index})").alias(name)
            if name in CATALOG_INTEGERS
            else F.expr(f"nullif(get(fields, {index}), '') as {name}")
        )
        for index, name in enumerate(CATALOG.names)
    ]
    type_error_flags = [
        (
            F.expr(f"get(fields, {name}_at) != ''")
            & F.isnull(parse_strict_int(f"get(fields, {name}_at)"))
        ).alias(f"bad_{name}")
        for name in CATALOG_INTEGERS
    ]
    lineage_columns = ["delivery_id", "path", F.expr("line_index + 1 as line_no")]
    return tokenized.select(
        *lineage_columns,
        "line_text",
        "fields",
        *catalog_columns,
        *_HEADER_CHECK_COLUMNS,
        *type_error_flags,
    )


def records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, then the catalog columns, from all data lines, including malformed and duplicate ones."""
    return lines.filter("line_no > 1").selectExpr(*extra_columns, *CATALOG.names)


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each delivery's missing and unexpected header columns, and integer columns with non-integer values."""
    mistyped_columns = ", ".join(
        f"if(any(line_no > 1 and bad_{name}), '{name}', null)"
        for name in CATALOG_INTEGERS
    )
    return (
        lines.groupBy("delivery_id", "path", *_HEADER_CHECK_COLUMNS)
        .agg(
            F.expr(f"concat_ws(',', {mistyped_columns}) as mistyped_columns"),
            F.expr("count_if(line_no > 1) as records"),
        )
        .selectExpr(
            "delivery_id",
            "path",
            "missing_columns",
            "unexpected_columns",
            "mistyped_columns",
            "missing_columns = '' and mistyped_columns = '' as schema_valid",
            "in_order",
            "records",
        )
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Return records that violate the catalog schema, with their delivery id, line number and first failed check."""
    has_bad_integer = " or ".join(
        f"({name} is null and get(fields, {CATALOG.names.index(name)}) != '')"
        for name in CATALOG_INTEGERS
    )
    is_missing_required = " or ".join(f"{name} is null" for name in CATALOG_REQUIRED)
    reason = f"""case when size(fields) != {len(CATALOG)} then 'field_count'
                      when {has_bad_integer} then 'bad_integer'
                      when {is_missing_required} then 'required_null' end"""
    return (
        lines.filter("line_no > 1")
        .selectExpr(
            "delivery_id",
            "line_no",
            f"{reason} as reason",
            "size(fields) as field_count",
            "line_text",
        )
        .filter("reason is not null")
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``, using null-safe equality.

    Equivalent to ``subtract``, but as a single aggregation so both sides are deduplicated map-side. When ``incoming``
    is small enough to broadcast, only existing rows with a matching hash are shuffled.
    """
    if fits_broadcast(incoming):
        row_hash = f"xxhash64({', '.join(incoming.columns)})"
        incoming_hashes = F.broadcast(incoming.selectExpr(f"{row_hash} as _offered"))
        existing = existing.join(
            incoming_hashes, F.expr(f"{row_hash} = _offered"), "left_semi"
        )
    combined = incoming.selectExpr("*", "false as _known").unionByName(
        existing.selectExpr("*", "true as _known")
    )
    return (
        combined.groupBy(*incoming.columns)
        .agg(F.expr("any(_known) as _known"))
        .filter("not _known")
        .drop("_known")
    )
