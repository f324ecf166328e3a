"""Read corpus tables stored as ``<name>.parquet`` in one directory. Extra columns are allowed.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
* ``labels``: ``doc_id``, with ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents.
* ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training.
* ``pages``: ``page_id`` and ``url``.
* ``embeddings``: ``vec_id`` and ``embedding``, an array of floats or doubles.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))
