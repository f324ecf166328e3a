"""Read and write event CSV files, which have a header and eight positional event columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from shoptally.schemas import EVENT_COLUMNS, EVENT_SCHEMA

HEADER = ",".join(EVENT_COLUMNS)

# Collector output schema, with 32-bit user and product ids. ``parse_price`` casts the price.
RAW_SCHEMA = (
    "id bigint, user_id int, event_type string, product_id int, category string, "
    "price string, country string, event_time string"
)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
CSV_OPTIONS = {
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# About 35 MB per file for typical events.
ROWS_PER_FILE = 500_000


def parse_price(column: str) -> Column:
    """Parse a finite decimal number with an optional exponent; return null for anything else.

    The JVM parser also accepts ``12f``, ``0x1p3`` and ``NaN``, and a single NaN would propagate to
    a country's total revenue. These checks cost a fifth as much as a regex. Taking the value
    modulo infinity leaves finite numbers unchanged and turns infinities into NaN.
    """
    finite_value = f"nanvl(try_cast({column} AS double) % double('inf'), NULL)"
    is_decimal = f"substr({column}, -1) <= '9' AND instr({column}, 'x') + instr({column}, 'X') = 0"
    return F.expr(f"CASE WHEN {is_decimal} THEN {finite_value} END")


def read_event_csv(
    spark: SparkSession, path: str, check_header: bool = False
) -> DataFrame:
    """Read typed events from a raw CSV file or directory.

    Blank lines and each file's header (its first non-blank line) are skipped. Each remaining line
    produces a row: empty, missing or unparsable fields are null, and extra fields are ignored.
    Records never span lines, so large files are splittable. With ``check_header``, a header that
    does not match the schema fails the read; otherwise columns are mapped by position.
    """
    return _read_typed_events(
        spark.read.option("enforceSchema", not check_header), path
    )


def stream_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stream events from CSV files arriving in a directory, parsed as in ``read_event_csv``."""
    return _read_typed_events(spark.readStream, path)


def _read_typed_events(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    raw_df = (
        reader.schema(RAW_SCHEMA)
        .options(header=True, mode="PERMISSIVE", **CSV_OPTIONS)
        .csv(path)
    )
    return raw_df.withColumn("price", parse_price("price"))


def export_events(
    events: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite a directory with uncompressed event CSV files, each with a header.

    The files are not splittable on read, so each is capped at ``rows_per_file`` rows.
    """
    options = {
        "header": True,
        "emptyValue": "",
        "lineSep": "\n",
        "compression": "none",
        **CSV_OPTIONS,
    }
    writer = events.select(*EVENT_COLUMNS).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.options(**options).csv(path, mode="overwrite")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_events`` with 64-bit ids, validating every header.

    Values may contain line breaks, so each file is read in full by a single task.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "lineSep": "\n",
    }
    return (
        spark.read.schema(EVENT_SCHEMA)
        .options(multiLine=True, **options, **CSV_OPTIONS)
        .csv(path)
    )
