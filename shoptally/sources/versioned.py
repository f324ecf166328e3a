"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators.skew import LookupTable
from shoptally.sources.storage import Folder, empty_dataframe


class VersionedTable:
    """A copy-on-write Parquet table in which each version is a manifest of data files.

    An update rewrites only the files that contain a changed key, then atomically commits a new
    manifest. Files are never modified or deleted, so a failed write leaves the last version
    readable, and readers of older versions are unaffected. Concurrent writers are not supported.

    With ``ordered_by``, the files written by an update are range-partitioned on that column, so
    later updates to nearby values still touch few files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, ordered_by: str | None = None
    ) -> None:
        self._spark = spark
        self._ordered_by = ordered_by
        self._path = path
        self._empty = empty_dataframe(spark, schema)
        self._versions = Folder(spark, f"{path}/versions")

    def files(self) -> list[str]:
        """Return the data files of the latest version, relative to the table path."""
        return self._newest()[1]

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame before the first write."""
        return self._scan(self.files())

    def overwrite(self, df: DataFrame) -> None:
        """Commit a new version containing only the rows of ``df``."""
        self._publish(self._newest()[0] + 1, [], df)

    def replace(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Commit a new version that replaces the rows matching ``keys_df`` with ``updates_df``."""
        self.merge(keys_df, lambda existing_df: updates_df)

    def merge(
        self, keys_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching the given non-null keys with ``merge_fn`` applied to them."""
        version, files = self._newest()
        if not files:
            self._publish(version + 1, [], self._in_order(merge_fn(self._empty)))
            return
        changed_keys = LookupTable(keys_df.distinct(), keys_df.columns)
        key_files_df = self._scan(files).selectExpr(
            *keys_df.columns, "_metadata.file_name AS data_file"
        )
        affected_files_df = (
            changed_keys.join(key_files_df, "left_semi").select("data_file").distinct()
        )
        affected_names = {row.data_file for row in affected_files_df.collect()}
        affected_files = {
            file for file in files if file.rpartition("/")[2] in affected_names
        }
        existing_df = self._scan(sorted(affected_files))
        merged_df = merge_fn(changed_keys.join(existing_df, "left_semi")).select(
            *self._empty.columns
        )
        output_df = self._in_order(
            changed_keys.join(existing_df, "left_anti").unionByName(merged_df)
        )
        self._publish(
            version + 1,
            [file for file in files if file not in affected_files],
            output_df,
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df if self._ordered_by is None else df.orderBy(self._ordered_by)

    def _newest(self) -> tuple[int, list[str]]:
        manifests = self._versions.names("*.json")
        if not manifests:
            return 0, []
        return int(manifests[-1].removesuffix(".json")), json.loads(
            self._versions.read_text(manifests[-1])
        )

    def _scan(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(*(f"{self._path}/{file}" for file in files))

    def _publish(self, version: int, unchanged_files: list[str], df: DataFrame) -> None:
        data_dir = f"data/{uuid.uuid4().hex}"
        df.select(*self._empty.columns).write.parquet(f"{self._path}/{data_dir}")
        new_files = Folder(self._spark, f"{self._path}/{data_dir}").names("part-*")
        manifest = json.dumps(
            unchanged_files + [f"{data_dir}/{name}" for name in new_files]
        )
        if not self._versions.publish(
            self._versions.write_draft([manifest]), f"{version:010}.json"
        ):
            raise RuntimeError(
                f"another writer has published version {version} of {self._path}"
            )
