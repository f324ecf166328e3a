"""Schemas and readers for the shop's tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.schemas import DELIVERY_SCHEMA, EVENT_SCHEMA, LEDGER_SCHEMA

TABLE_SCHEMAS = {
    "event_log": EVENT_SCHEMA,
    "app_events": EVENT_SCHEMA,
    "event_deliveries": DELIVERY_SCHEMA,
    "event_restatements": DELIVERY_SCHEMA,
    "event_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "run_files": "results_dir string, file_name string, body string",
    "run_ledger": LEDGER_SCHEMA,
    "allowed_values": "field_name string, allowed_value string",
}

LISTED_FIELDS = ("event_type", "category", "country")
MAX_ALLOWED_VALUES = 10_000

AllowedValues = dict[str, list[str]]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight event columns from any Parquet table that has them."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_allowed_values(spark: SparkSession, data_dir: str) -> AllowedValues:
    """Return the allowed values for each field, sorted by code point.

    The values are configuration that jobs inline into expressions, so the table must be small.
    Raises ``ValueError`` if it has more than ``MAX_ALLOWED_VALUES`` rows.
    """
    rows = read_table(spark, data_dir, "allowed_values").take(MAX_ALLOWED_VALUES + 1)
    if len(rows) > MAX_ALLOWED_VALUES:
        raise ValueError(f"allowed_values has more than {MAX_ALLOWED_VALUES} rows")
    return {
        field: sorted({value for name, value in rows if name == field})
        for field in LISTED_FIELDS
    }
