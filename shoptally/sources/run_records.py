"""Read and write run records: one JSON document per run, named ``<mode>_<epoch seconds>.json``."""

import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.schemas import RUN_COLUMNS, RUN_FIELDS
from shoptally.sources.storage import Folder, empty_dataframe, read_parquet
from shoptally.sources.tables import TABLE_SCHEMAS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "shoptally: end of document"


def read_run_files(spark: SparkSession, results_path: str) -> DataFrame:
    """Read raw run files as ``results_dir``, ``file_name`` and ``body``.

    The path is either a directory, scanned recursively for non-empty ``*.json`` files, or a
    ``.parquet`` archive that already has these three columns. A missing directory yields no rows.
    """
    if results_path.endswith(".parquet"):
        return read_parquet(spark, results_path, TABLE_SCHEMAS["run_files"])
    if not Folder(spark, results_path).names():
        return empty_dataframe(spark, TABLE_SCHEMAS["run_files"])
    files = spark.read.text(
        results_path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return files.select(
        F.regexp_replace(path, "^file:|/[^/]*$", "").alias("results_dir"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.col("value").alias("body"),
    )


def is_json_file() -> Column:
    """Check whether ``file_name`` has the ``.json`` extension used by run records."""
    return F.col("file_name").endswith(".json")


def file_epoch() -> Column:
    """Extract the epoch seconds suffix from ``file_name``, or null if there is none."""
    return F.regexp_extract("file_name", r"_([0-9]{1,18})\.json\z", 1).try_cast("long")


def parse_run_files(
    files: DataFrame, fields: Sequence[str] = tuple(RUN_FIELDS)
) -> DataFrame:
    """Parse the JSON files in ``files``, adding the run mode, requested fields and a ``status``.

    The status is ``loaded`` or ``no_mode`` if the body is exactly one JSON object, and ``corrupt``
    otherwise. Spark's parser ignores anything after the first value, so the body is wrapped in an
    array whose second and last element must be a sentinel.
    """
    field_names = list(dict.fromkeys(["mode", *fields]))
    record_schema = ", ".join(f"{name}: {RUN_FIELDS[name]}" for name in field_names)
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(f',{{"mode": "{_END_SENTINEL}"}}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{record_schema}>>", _STRICT_JSON_OPTIONS
    )
    is_valid = f"size(parsed) = 2 AND get(parsed, 1).mode = '{_END_SENTINEL}' AND parsed[0] IS NOT NULL"
    # The explode blocks pushdown of later filters, which would otherwise parse each body again.
    parsed_df = files.where(is_json_file()).withColumn(
        "parsed", F.explode(F.array(parsed))
    )
    return parsed_df.selectExpr(
        *files.columns,
        f"if({is_valid}, if(parsed[0].mode IS NULL, 'no_mode', 'loaded'), 'corrupt') AS status",
        *(f"get(parsed, 0).{name} AS {RUN_COLUMNS[name]}" for name in field_names),
    )


def get_valid_run_records(
    files: DataFrame, fields: Sequence[str] = tuple(RUN_FIELDS)
) -> DataFrame:
    """Parse raw files and return the valid records with their run mode and requested fields."""
    return (
        parse_run_files(files, fields).where("status = 'loaded'").drop("status", "body")
    )


def append_run_record(
    spark: SparkSession,
    results_dir: str,
    metadata: Mapping[str, object],
    rollups: Mapping[str, Iterable[Mapping[str, object]]],
) -> str:
    """Write a new run record to a results directory and return its path.

    ``metadata`` holds the non-array fields, including ``mode``. Entries in ``rollups`` are streamed
    to the file rather than collected in memory. The record is written to a temporary file and
    renamed once complete. If another run has taken the name, the epoch suffix is incremented.
    """
    folder = Folder(spark, results_dir)
    temp_name = folder.write_draft(_serialize_record(metadata, rollups))
    epoch = int(time.time())
    while not folder.publish(temp_name, name := f"{metadata['mode']}_{epoch}.json"):
        epoch += 1
    return f"{folder.path}/{name}"


def _serialize_record(
    metadata: Mapping[str, object], rollups: Mapping[str, Iterable]
) -> Iterator[str]:
    yield json.dumps(metadata, ensure_ascii=False, indent=2).removesuffix("\n}")
    for name, entries in rollups.items():
        yield f',\n  "{name}": ['
        for index, entry in enumerate(entries):
            yield f"{',' if index else ''}\n    {json.dumps(entry, ensure_ascii=False)}"
        yield "\n  ]"
    yield "\n}\n"
