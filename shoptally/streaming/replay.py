"""Replay a stored table through a streaming job to simulate live ingestion.

The table is staged once as a few batches of files. Each batch directory is then moved atomically
into a landing directory, and the job resumes from its checkpoint, processes it and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.sources.csv_lines import SPACES, restore_csv_files
from shoptally.sources.event_csv import stream_event_csv
from shoptally.sources.storage import Folder, overwrite_table, scratch_dir
from shoptally.streaming.job import StreamJob

DEFAULT_REPLAY_BATCHES = 3


def replay_table(
    df: DataFrame, job: StreamJob, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> None:
    """Replay rows through a new job in batches of roughly equal size, in their stored order."""
    indexed_df = df.withColumn("wave", F.monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "wave", [i / num_batches for i in range(1, num_batches)], 0.001
    )
    batch_index = sum(
        ((F.col("wave") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    work_dir = Folder(job.spark, scratch_dir(job.spark, "replay"))
    overwrite_table(
        indexed_df.withColumn("wave", batch_index),
        f"{work_dir.path}/staged",
        folder_by="wave",
    )
    _replay_staged_batches(
        work_dir, job.spark.readStream.schema(df.schema).parquet, job, num_batches
    )


def replay_csv_lines(
    lines_df: DataFrame, job: StreamJob, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> None:
    """Replay archived CSV lines through a new job as event CSV files; no file spans batches."""
    work_dir = Folder(job.spark, scratch_dir(job.spark, "replay"))
    for batch_index in range(num_batches):
        batch_df = lines_df.where(F.pmod("file_id", num_batches) == batch_index)
        restore_csv_files(
            batch_df, f"{work_dir.path}/staged/wave={batch_index}", SPACES
        )
    _replay_staged_batches(
        work_dir, lambda path: stream_event_csv(job.spark, path), job, num_batches
    )


def _replay_staged_batches(
    work_dir: Folder,
    read_stream: Callable[[str], DataFrame],
    job: StreamJob,
    num_batches: int,
) -> None:
    Folder(job.spark, f"{work_dir.path}/landing").create()
    stream_df = read_stream(f"{work_dir.path}/landing/*")
    for batch_index in range(num_batches):
        if work_dir.has(f"staged/wave={batch_index}"):
            work_dir.publish(f"staged/wave={batch_index}", f"landing/{batch_index}")
            job.catch_up(stream_df)
