"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the directory of the corpus
tables. All but the last preserve their input columns. Null text is treated as empty and stays
null, other columns pass through unchanged, and empty input produces empty output. See the
operators for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm import toxicity
from shoptally.llm.decontamination import Decontaminator
from shoptally.llm.jaccard_join import JaccardJoin
from shoptally.llm.packing import pack_documents
from shoptally.llm.pii import mask_personal_data
from shoptally.llm.queries import TOXICITY_THRESHOLD, read_labels, tokenizer_path
from shoptally.llm.tables import read_corpus_table
from shoptally.sources.storage import scratch_dir, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = toxicity.fit(docs, read_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return JaccardJoin().keep_one_per_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or an edited copy of one."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
