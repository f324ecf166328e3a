"""Read and write text files with custom file names, which Spark's writers do not support."""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoptally.sources.storage import Folder


def write_named_files(files: DataFrame, path: str) -> None:
    """Overwrite a directory with one UTF-8 file per (``name``, ``text``) row, written on executors.

    The directory also gets Spark ``part-`` files listing the names. It must be on a file system
    that PyArrow also supports: a local mount, HDFS, S3, Google Cloud Storage or Azure.
    """
    uri = Folder(files.sparkSession, path).address().replace("s3a://", "s3://", 1)

    def write_partition(rows: Iterator[Row]) -> None:
        fs, output_dir = FileSystem.from_uri(quote(uri, safe="/:@"))
        for row in rows:
            with fs.open_output_stream(
                f"{output_dir}/{row.name}", compression=None
            ) as stream:
                stream.write(row.text.encode())

    files.select("name").write.mode("overwrite").text(path)
    files.select("name", "text").foreachPartition(write_partition)


def read_named_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read a directory's files that match a glob pattern as (``name``, ``text``) rows."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter=pattern)
    return files.select(
        F.col("_metadata.file_name").alias("name"), F.col("value").alias("text")
    )
