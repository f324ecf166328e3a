"""An event table partitioned by month, with small-file compaction."""

import math
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.times import parse_date
from shoptally.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shoptally.sources.storage import Folder, read_parquet

DEFAULT_FILE_BYTES = 128 * 2**20

_SCHEMA = f"{EVENT_SCHEMA}, event_month date"
# Readers skip directories whose names start with an underscore.
_STAGING_DIR = "_compaction"
_MAX_REWRITES = 5


class MonthlyEventTable:
    """Parquet event table partitioned by ``event_month``, which is null for invalid timestamps.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def append(self, events_df: DataFrame) -> None:
        """Append all rows, keeping only the eight event columns."""
        df = events_df.select(
            *EVENT_COLUMNS, F.trunc(parse_date(), "month").alias("event_month")
        )
        df.write.parquet(self._folder.path, mode="append", partitionBy="event_month")

    def read(self) -> DataFrame:
        """Read the whole table."""
        return read_parquet(self._spark, self._folder.path, _SCHEMA)

    def file_sizes(self) -> DataFrame:
        """Return each partition's ``folder``, file count, total size and largest file size."""
        files_df = self._spark.read.load(
            self._folder.path, "binaryFile", recursiveFileLookup=True
        )
        stats_df = files_df.groupBy(F.expr("split_part(path, '/', -2) AS folder")).agg(
            F.expr("count(*) AS files"),
            F.expr("sum(length) AS stored_bytes"),
            F.expr("max(length) AS largest_bytes"),
        )
        month = F.substring_index("folder", "=", -1).try_cast("date")
        return stats_df.withColumn("event_month", month)

    def compact(self, target_bytes: int = DEFAULT_FILE_BYTES) -> list[str]:
        """Rewrite partitions with too many or oversized files and return their directory names.

        A partition is skipped if it has one file or its files average at least half the target,
        and no file exceeds twice the target. Rewriting changes a partition's size, so it is checked
        again afterwards. Nothing is deleted: replaced files are moved under ``_compaction``. A
        partition is briefly missing between the two renames; if a run is interrupted there, the
        next run completes the swap.
        """
        self._finish_swaps()
        rewritten = set()
        for _ in range(_MAX_REWRITES):
            to_compact = (
                self.file_sizes()
                .where(
                    (F.col("files") > F.ceil(2 * F.col("stored_bytes") / target_bytes))
                    | (F.col("largest_bytes") > 2 * target_bytes)
                )
                .collect()
            )
            plan = {
                row.folder: math.ceil(row.stored_bytes / target_bytes)
                for row in to_compact
            }
            if not plan:
                return sorted(rewritten)
            self._rewrite(plan)
            rewritten.update(plan)
        raise ValueError(
            f"{sorted(plan)} cannot be cut into files of about {target_bytes} bytes"
        )

    def _rewrite(self, files_per_partition: dict[str, int]) -> None:
        """Rewrite the partitions in one job, with one task per output file, and swap each in."""
        path = self._folder.path
        staging_dir = f"{_STAGING_DIR}/{uuid.uuid4().hex}"
        reader = self._spark.read.schema(_SCHEMA).option("basePath", path)
        df = reader.parquet(*(f"{path}/{name}" for name in files_per_partition))
        file_counts = list(files_per_partition.values())
        partition_dir = F.expr("split_part(_metadata.file_path, '/', -2)")
        first_task, num_files = (
            F.map_from_arrays(F.lit(list(files_per_partition)), F.lit(values))[
                partition_dir
            ]
            for values in ([0, *accumulate(file_counts[:-1])], file_counts)
        )
        assigned_df = df.withColumn(
            "task", first_task + F.pmod(F.hash(*EVENT_COLUMNS), num_files)
        )
        repartitioned_df = assigned_df.repartitionById(sum(file_counts), "task").drop(
            "task"
        )
        sorted_df = repartitioned_df.sortWithinPartitions("event_month", "id")
        sorted_df.write.parquet(f"{path}/{staging_dir}/new", partitionBy="event_month")

        Folder(self._spark, f"{path}/{staging_dir}/old").create()
        for name in files_per_partition:
            self._folder.publish(name, f"{staging_dir}/old/{name}")
            self._folder.publish(f"{staging_dir}/new/{name}", name)

    def _finish_swaps(self) -> None:
        """Publish the staged files of any partition whose old files were already moved out."""
        for run_id in self._folder.names(f"{_STAGING_DIR}/*"):
            for month in self._folder.names(
                f"{_STAGING_DIR}/{run_id}/new/event_month=*"
            ):
                if self._folder.has(f"{_STAGING_DIR}/{run_id}/old/{month}"):
                    Folder(self._spark, f"{self._folder.path}/{month}").create()
                    for file in self._folder.names(
                        f"{_STAGING_DIR}/{run_id}/new/{month}/part-*"
                    ):
                        self._folder.publish(
                            f"{_STAGING_DIR}/{run_id}/new/{month}/{file}",
                            f"{month}/{file}",
                        )
