"""Small synthetic corpora and pure Python helpers for checking results."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SYLLABLES = "ka lo mi nu pe ra si tu vé wo".split()

# Synthetic texts that deliberately cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "!!! ... ???",
    "nul\x00byte and no\u00a0break, ÀÉİẞ, 漢字 and 🙂🙂",
    "w" * 70_000,
    "again " * 20_000,
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "block digest doc found id key keys label node row score shard size spans value".split()


def prose(seed: int, words: int) -> str:
    """Generate deterministic nonsense text in which short words are frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_every_nth_word(
    text: str, step: int, marker: object = "x", start: int = 0
) -> str:
    """Replace every ``step``-th word with a unique token, beginning at index ``start``."""
    words = text.split()
    for index in range(start, len(words), step):
        words[index] = f"edit{marker}y{index}"
    return " ".join(words)


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(_to_arrow_table(rows, schema), schema).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs using ``table``."""
    return table(spark, rows, "doc_id long, text string")


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, label)`` pairs using ``table``."""
    return table(spark, rows, "doc_id long, label int")


def write_corpus(data_dir, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables, leaving omitted tables empty and padding short rows with nulls."""
    for name, schema in CORPUS_SCHEMAS.items():
        arrow_table = _to_arrow_table(
            tables.get(name, []), f"{schema}, held_out string, score string"
        )
        pq.write_table(arrow_table, table_path(data_dir, name))
    return str(data_dir)


def brute_force_clusters(rows: list[tuple], are_linked) -> list[tuple]:
    """Cluster ``(id, content)`` rows pairwise; return ``(id, degree, cluster id, kept)`` tuples."""
    nodes = [index for index, (row_id, _) in enumerate(rows) if row_id is not None]
    neighbors = {
        node: [
            other
            for other in nodes
            if other != node and are_linked(rows[node][1], rows[other][1])
        ]
        for node in nodes
    }
    cluster_ids = {node: rows[node][0] for node in nodes}
    while any(
        cluster_ids[other] < cluster_ids[node]
        for node in nodes
        for other in neighbors[node]
    ):
        cluster_ids = {
            node: min(cluster_ids[other] for other in [node, *neighbors[node]])
            for node in nodes
        }
    return [
        (
            row_id,
            len(neighbors.get(index, [])),
            cluster_ids.get(index),
            cluster_ids.get(index) == row_id,
        )
        for index, (row_id, _) in enumerate(rows)
    ]
