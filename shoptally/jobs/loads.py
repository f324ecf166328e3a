"""Ingestion jobs that load raw input into tables and account for every excluded row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.times import parse_timestamp
from shoptally.operators.csv_checks import validate_lines
from shoptally.operators.quality import add_validation_errors
from shoptally.operators.repeats import flag_duplicate_candidates, deduplicate_by_id
from shoptally.schemas import EVENT_COLUMNS, RUN_SCHEMA
from shoptally.sources.event_csv import read_event_csv
from shoptally.sources.run_records import parse_run_files
from shoptally.sources.storage import (
    materialize,
    read_parquet,
    store,
    store_with_quarantine,
)
from shoptally.sources.tables import AllowedValues
from shoptally.sources.versioned import VersionedTable


def load_csv_strictly(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write well-formed lines as typed events and quarantine the rest with their raw text.

    Returns both accepted and quarantined rows, distinguished by ``outcome``.
    """
    is_accepted = F.col("outcome") == "accepted"
    validated_df = validate_lines(lines_df).withColumn(
        "line_text", F.when(~is_accepted, F.col("line_text"))
    )
    return store_with_quarantine(validated_df, output_dir, is_accepted)


def convert_csv_by_month(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Overwrite a Parquet table with the CSV events, partitioned by month, and return it.

    Events without a valid timestamp go to the null partition. Exports are roughly sorted by time,
    so each task writes to few partitions and no shuffle is needed to get large files.
    """
    events_df = read_event_csv(spark, input_path).withColumn(
        "parsed_time", parse_timestamp()
    )
    month = F.trunc(F.col("parsed_time").cast("date"), "month")
    return store(
        events_df.withColumn("event_month", month), table_path, folder_by="event_month"
    )


def validate_events(
    events_df: DataFrame, allowed_values: AllowedValues, output_dir: str
) -> DataFrame:
    """Write valid events and quarantine invalid ones with their ``faults``; return both."""
    validated_df = add_validation_errors(events_df, allowed_values)
    return store_with_quarantine(validated_df, output_dir, F.col("faults") == "none")


def deduplicate_events(events_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per id to ``part=clean`` and rows with a null id to ``part=quarantine``.

    A single write partitions the log, staging all duplicate candidates in ``part=repeated``. Only
    those are reread, shuffled for deduplication and appended. Returns the clean rows.
    """
    partition_sql = "CASE WHEN id IS NULL THEN 'quarantine' WHEN repeated THEN 'repeated' ELSE 'clean' END"
    flagged_df = flag_duplicate_candidates(events_df).selectExpr(
        *EVENT_COLUMNS, "1L AS copies", "1L AS versions", f"{partition_sql} AS part"
    )
    candidates_df = store(flagged_df, output_dir, folder_by="part").where(
        "part = 'repeated'"
    )
    deduped_df = deduplicate_by_id(candidates_df)
    deduped_df.write.parquet(f"{output_dir}/part=clean", mode="append")
    return read_parquet(
        events_df.sparkSession, f"{output_dir}/part=clean", deduped_df.schema
    )


class RunArchive:
    """Archive of run records from all results directories, with a quarantine for invalid files."""

    KEYS = ("results_dir", "file_name")

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_schema = "results_dir string, file_name string"
        self.ledger = VersionedTable(
            spark, f"{path}/ledger", f"{key_schema}, {RUN_SCHEMA}"
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{key_schema}, status string, body string"
        )

    def load(self, files_df: DataFrame) -> None:
        """Upsert raw files by directory and file name, skipping any not named ``*.json``.

        Loading is idempotent, and reloading a repaired file removes it from quarantine.
        """
        quarantine_body = F.expr("if(status = 'loaded', NULL, body)")
        parsed_df = materialize(
            parse_run_files(files_df).withColumn("body", quarantine_body)
        )
        keys_df = parsed_df.select(*self.KEYS)
        self.ledger.replace(keys_df, parsed_df.where("status = 'loaded'"))
        self.quarantine.replace(keys_df, parsed_df.where("status != 'loaded'"))
