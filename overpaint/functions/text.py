"""String column expressions for catalog labels, CSV parsing, templates and number formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a quoted or unquoted CSV field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = f"({_QUOTED}|[^,]*+),"


def top_level_dir(path: str) -> Column:
    """Return the part of a path before the first slash, or the whole path if it has none."""
    return F.substring_index(path, "/", 1)


def first_list_item(literal: str) -> Column:
    """Return the first item of a list literal like ``['Ice Fair', 'Rooftops']``, or an empty string for ``[]``."""
    return F.regexp_replace(
        F.translate(F.substring_index(literal, ",", 1), "[]'", ""), r"\A | \z", ""
    )


def normalize_whitespace(text: str) -> Column:
    """Trim leading and trailing spaces, then collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(F.trim(text), r"\s+", " ")


def null_to_empty(text: str) -> Column:
    """Replace null with an empty string, matching how missing labels appear in a CSV export."""
    return F.expr(f"coalesce({text}, '')")


def split_csv_line(line: str) -> Column:
    """Split a CSV line into an array of fields. Unlike ``from_csv``, this preserves the field count.

    Only fully quoted fields are unquoted. A field with a stray quote is left unchanged.
    """
    is_quoted = rf"""startswith(field, '"') and field rlike r'\A{_QUOTED}\z'"""
    unquoted = f"""if({is_quoted}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return F.expr(f"""if(contains({line}, '"'),
               transform(regexp_extract_all({line} || ',', '{_CSV_FIELD}', 1), field -> {unquoted}),
               split({line}, ','))""")


def parse_strict_int(text: str) -> Column:
    """Parse an optionally signed 32-bit integer, or return null. Unlike a plain cast, this rejects whitespace."""
    return F.expr(
        rf"if({text} rlike r'\A[+-]?[0-9]+\z', try_cast({text} as int), null)"
    )


def fill_template(template: str, **values: Column | str) -> Column:
    """Replace each ``{name}`` placeholder with a column value. Substitution is not recursive."""
    parts = list(Formatter().parse(template))
    pattern = "".join(
        text.replace("%", "%%") + ("%s" if name else "") for text, name, _, _ in parts
    )
    return F.format_string(pattern, *(values[name] for _, name, _, _ in parts if name))


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number to ``decimals`` places, rounding half to even. Negatives that round to zero keep their sign."""
    return F.format_string(
        f"%s%.{decimals}f",
        F.when(number < 0, "-").otherwise(""),
        F.bround(F.abs(number), decimals),
    )
