"""Validate the headers and data lines of archived CSV files against the event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.text import ascii_lower
from shoptally.operators.skew import LookupTable
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.csv_lines import SPACES, SPACES_AND_TABS, has_content
from shoptally.sources.event_csv import CSV_OPTIONS, parse_price

_COMMA_AND_FIELD = r',((?:"[^"]*+"?|[^,"]++)*+)'
_INTEGER_TYPES = {"id": "bigint", "user_id": "int", "product_id": "int"}


def _parse_header_names(header: Column) -> Column:
    """Parse lowercase column names, stripping any byte-order mark and enclosing quotes."""
    text = F.regexp_replace(ascii_lower(header), r"^\ufeff?", ",")
    fields = F.regexp_extract_all(text, F.lit(_COMMA_AND_FIELD), 1)
    return F.transform(
        fields, lambda field: F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    )


def check_headers(lines: DataFrame, blank_chars: str = SPACES_AND_TABS) -> DataFrame:
    """Validate each file's header, and report its line number and the file's data line count.

    ``status`` is ``ok``, ``reordered`` (expected names in a different order), ``missing`` (no
    expected names), ``mismatch`` or ``empty``. Quotes, ASCII case and a byte-order mark are ignored.
    """
    content_line_no = F.when(has_content(blank_chars), F.col("line_no"))
    files = (
        lines.withColumn("line_no", content_line_no)
        .groupBy("file_id")
        .agg(
            _parse_header_names(F.min_by("line_text", "line_no")).alias("names"),
            F.expr("min(line_no) AS header_line_no"),
            F.expr("greatest(count(line_no) - 1, 0) AS data_lines"),
        )
    )
    return files.withColumn("expected", F.lit(list(EVENT_COLUMNS))).selectExpr(
        "file_id",
        """CASE WHEN names IS NULL THEN 'empty'
                WHEN names = expected THEN 'ok'
                WHEN sort_array(names) = sort_array(expected) THEN 'reordered'
                WHEN arrays_overlap(names, expected) THEN 'mismatch'
                ELSE 'missing' END AS status""",
        """int(nullif(array_position(zip_with(names, expected, (a, b) -> a <=> b), false), 0))
            AS first_wrong_field""",
        "data_lines",
        "header_line_no",
    )


def validate_lines(lines: DataFrame, blank_chars: str = SPACES) -> DataFrame:
    """Parse each data line into typed event columns and a validation ``outcome``.

    In order of precedence, the outcomes are ``bad_header``, ``field_count``, ``bad_number`` and
    ``accepted``.
    """
    header_checks = check_headers(lines, blank_chars)
    headers = header_checks.selectExpr(
        "file_id", "header_line_no", "status = 'ok' AS fits"
    )
    rows = LookupTable(headers, ["file_id"]).join(lines.where(has_content(blank_chars)))
    # Read every field as a string, so that only a wrong field count marks a record as corrupt.
    string_schema = ", ".join(
        f"{name} string" for name in (*EVENT_COLUMNS, "miscounted")
    )
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "miscounted"}
    fields = F.from_csv("line_text", string_schema, options)
    parsed = rows.where("line_no > header_line_no").select(
        "*", F.inline(F.array(fields))
    )

    numeric_cols = {
        name: F.col(name).try_cast(dtype) for name, dtype in _INTEGER_TYPES.items()
    }
    numeric_cols["price"] = parse_price("price")
    raw_cols = {f"{name}_text": F.col(name) for name in numeric_cols}
    typed = parsed.withColumns(numeric_cols | raw_cols)
    bad_number = F.lit(False)
    for name, raw_name in zip(numeric_cols, raw_cols):
        bad_number |= F.col(raw_name).isNotNull() & (
            F.col(name).isNull() | _is_padded(raw_name)
        )
    outcome = (
        F.when(~F.col("fits"), "bad_header")
        .when(F.col("miscounted").isNotNull(), "field_count")
        .when(bad_number, "bad_number")
        .otherwise("accepted")
    )
    return typed.select(
        "file_id", "line_no", "line_text", outcome.alias("outcome"), *EVENT_COLUMNS
    )


def _is_padded(field: str) -> Column:
    """Check for leading or trailing whitespace, which a numeric cast would silently trim."""
    return F.expr(f"left({field}, 1) <= ' ' OR substr({field}, -1) <= ' '")
