"""Queries that run the corpus operators with production settings on full tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.llm import context_mixing, quality, toxicity
from shoptally.llm.decontamination import Decontaminator
from shoptally.llm.embedding_dedup import cluster_embeddings
from shoptally.llm.jaccard_join import JaccardJoin
from shoptally.llm.packing import pack_documents
from shoptally.llm.pii import RECOGNIZERS, find_pii
from shoptally.llm.substring_dedup import remove_repeated_passages
from shoptally.llm.tables import read_corpus_table
from shoptally.llm.unigram import UnigramModel
from shoptally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_WORD_SQL = r"'[^\x20\x09-\x0D]+'"


def _clusters_sql(rows: str, links: str, id_column: str, cluster_column: str) -> str:
    """Build DuckDB SQL for connected components of ``rows (id)`` over symmetric ``links (a, b)``."""
    return f"""
        WITH RECURSIVE items AS ({rows}), links AS MATERIALIZED ({links}),
        reach AS (SELECT id, id AS other FROM items
                  UNION SELECT id, b FROM reach JOIN links ON a = other)
        SELECT id AS {id_column}, (SELECT count(*) FROM links WHERE a = id) AS n_links,
               min(other) AS {cluster_column}, min(other) = id AS kept
        FROM reach GROUP BY id"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-mixing and unigram log probabilities, using a 10% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 10)
    )
    train_docs = docs.where("NOT held_out")
    mixing_score = context_mixing.score(context_mixing.fit(train_docs)).alias("mixed")
    unigram_model = UnigramModel(train_docs)
    return unigram_model.score(
        docs.select("doc_id", "held_out", "text", mixing_score)
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{unigram_model.tokens}L AS train_tokens",
        "log10_probability AS base_score",
        "mixed.log10_probability AS score",
        "mixed.bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = quality.fit(
        docs, read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    return _predict_held_out(docs, is_held_out, quality.score(model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = toxicity.fit(
        docs, read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    return _predict_held_out(
        docs, is_held_out, toxicity.score(model), TOXICITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule, if any."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its edge count."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = _clusters_sql(
    f"""SELECT doc_id AS id,
               list_distinct([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingles
        FROM (SELECT *, regexp_extract_all(lower(coalesce(text, '')), {_WORD_SQL}) AS w
              FROM documents)""",
    """WITH parts AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items)
       SELECT x.id AS a, y.id AS b FROM parts x JOIN parts y USING (shingle) WHERE a <> b
       GROUP BY a, b, x.size, y.size HAVING count(*) / (x.size + y.size - count(*)) >= 0.8""",
    "doc_id",
    "class_id",
)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the matched item and its position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().matches(docs, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path()
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed word count and a checksum of its deduplicated text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS w FROM documents),
    repeats AS (
        SELECT doc_id, i FROM (SELECT *, unnest(range(1, len(w) - 11)) AS i FROM split)
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(w[i:i + 12], ' '))),
    covered AS (SELECT doc_id, unnest(range(i, i + 13)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS words, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split)
        ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, len(w) - coalesce(words, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster by cosine similarity, and its edge count."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = _clusters_sql(
    """SELECT vec_id AS id,
              if(list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
                 AND list_bool_or([x <> 0 FOR x IN embedding]), embedding::DOUBLE[], NULL) AS v
       FROM embeddings""",
    """SELECT x.id AS a, y.id AS b FROM items x JOIN items y
       ON x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.95""",
    "vec_id",
    "component_id",
)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for the mandatory kinds."""

    def filter_spans(*kinds):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans):
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    mandatory_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.mandatory
    ]
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ),
        F.sha2(format_spans(filter_spans(*mandatory_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table in the classifiers' ``(doc_id, label)`` schema."""
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{column} AS label"
    )


def tokenizer_path() -> str:
    """Return the path to the production tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``num_folds``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _predict_held_out(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
