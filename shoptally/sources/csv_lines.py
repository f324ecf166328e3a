"""Raw CSV exports archived one row per line, as ``file_id``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.operators.skew import LookupTable
from shoptally.sources.event_csv import HEADER

LINES_PER_FILE = 2_000_000

# Character sets a loader can treat as blank. The last one matches Spark's CSV reader.
SPACES = " "
SPACES_AND_TABS = " \t"
SPACES_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def has_content(blank_chars: str) -> Column:
    """Check whether ``line_text`` contains any character outside ``blank_chars``.

    ``blank_chars`` must not contain code points above the space character (U+0020).
    """
    return (F.col("line_text") >= "!") | (
        F.btrim("line_text", F.lit(blank_chars)) != ""
    )


def filter_data_lines(lines: DataFrame, blank_chars: str) -> DataFrame:
    """Drop blank lines and each file's header (its first non-blank line).

    The header is almost always line 1, so the lookup table only holds the few exceptions.
    """
    non_blank_lines = lines.where(has_content(blank_chars))
    headers = non_blank_lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_line_no")
    )
    header_lookup = LookupTable(headers.where("header_line_no != 1"), ["file_id"])
    data_lines = header_lookup.join(non_blank_lines, "left").where(
        "line_no > coalesce(header_line_no, 1)"
    )
    return data_lines.drop("header_line_no")


def restore_csv_files(
    lines: DataFrame, path: str, blank_chars: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write the archived data lines to a new directory of CSV files with headers.

    Files are split by line count rather than ``file_id``. This avoids a shuffle, and avoids skew
    when a single export holds a third of all lines. Data lines that the CSV reader would skip as
    blank get a trailing comma, which does not change any field value.
    """
    is_first_line = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION % lines_per_file == 0
    )
    header = F.when(is_first_line, f"{HEADER}\n")
    comma = F.when(~has_content(SPACES_AND_CONTROLS), ",")
    output_lines = filter_data_lines(lines, blank_chars).select(
        F.concat_ws("", header, "line_text", comma)
    )
    output_lines.write.option("maxRecordsPerFile", lines_per_file).text(path)
