"""Shared storage helpers: scratch directories, checkpoints, Parquet tables and file operations.

Paths go through the Hadoop FileSystem API, so they resolve the same way as in Spark's readers.
"""

import tempfile
import uuid
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptally.session import using_settings

_CHUNKS_PER_WRITE = 4_096

# A task writing to only a few partitions keeps a writer open for each, which avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shoptally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def overwrite_table(df: DataFrame, path: str, folder_by: str | None = None) -> None:
    """Overwrite an entire Parquet table, partitioned by the ``folder_by`` column if given."""
    writer = df.write.option("partitionOverwriteMode", "static")
    with using_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if folder_by else {}
    ):
        writer.parquet(path, mode="overwrite", partitionBy=folder_by)


def overwrite_partitions(df: DataFrame, path: str, folder_by: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=folder_by)


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, which works even if it has no data files."""
    return spark.read.schema(schema).parquet(path)


def store(df: DataFrame, path: str, folder_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    overwrite_table(df, path, folder_by)
    return read_parquet(df.sparkSession, path, df.schema)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table: compressed, columnar and of known size.

    A checkpoint inherits the size estimate of the plan it truncates. In iterative joins that
    estimate compounds until planning takes longer than execution. Reading a table resets it.
    """
    return store(df, scratch_dir(df.sparkSession, "stash"))


def store_with_quarantine(df: DataFrame, path: str, is_clean: Column) -> DataFrame:
    """Overwrite the ``part=clean`` and ``part=quarantine`` partitions and return all their rows.

    Both are written in a single pass and commit, so each row ends up in exactly one.
    """
    partition_value = F.when(is_clean, "clean").otherwise("quarantine")
    stored_df = store(df.withColumn("part", partition_value), path, "part")
    for name in ("clean", "quarantine"):
        Folder(df.sparkSession, f"{path}/part={name}").create()
    return stored_df


class Folder:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Check whether a file or directory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size of the directory's files in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, chunks: Iterable[str]) -> None:
        """Stream text to a UTF-8 file, overwriting any existing content."""
        stream = self._files.create(self._child(name), True)
        try:
            for batch in batched(chunks, _CHUNKS_PER_WRITE):
                stream.write("".join(batch).encode())
        finally:
            stream.close()

    def write_draft(self, chunks: Iterable[str]) -> str:
        """Stream text to a hidden temporary file and return its name for use with ``publish``."""
        name = f".draft-{uuid.uuid4().hex}"
        self.write_text(name, chunks)
        return name

    def publish(self, temp_name: str, name: str) -> bool:
        """Atomically rename a finished file or directory. Return False if ``name`` exists."""
        if self.has(name):
            return False
        if self._files.rename(self._child(temp_name), self._child(name)):
            return True
        if self.has(name):
            return False
        raise OSError(f"could not publish {self.path}/{name}")
