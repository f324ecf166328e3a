"""Tests for the corpus queries and pipeline, run on Parquet tables."""

import inspect
import zlib
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptally.llm import queries
from shoptally.llm.tables import read_corpus_table
from shoptally.sources.storage import store
from shoptally.sources.tables import table_path
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    replace_every_nth_word,
    prose,
    table,
    write_corpus,
)
from tests.llm.test_classifiers import rude
from tests.support import assert_rows_equal, statement_of, collect_tuples

QUERIES = [
    member
    for _, member in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(member).parameters) == ["spark", "data_dir"]
]


@pytest.mark.parametrize("query", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(spark, small_dir, query):
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(table_path(small_dir, name)).create_view(name)
    result_df = query(spark, small_dir)
    expected = connection.sql(statement_of(query))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert not query(spark, write_corpus(tmp_path)).collect()


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_row_when_values_are_null(spark, tmp_path, query):
    rows = [(1,), (2,), (None,)]
    tables = dict.fromkeys(CORPUS_SCHEMAS, rows) | {
        "labels": [(1, 0, 0), (2, 1, 1), (None,)]
    }
    result_df = query(spark, write_corpus(tmp_path, **tables))
    assert_rows_equal([row[:1] for row in collect_tuples(result_df)], rows)


@pytest.mark.parametrize(
    ("query", "label", "rare_class"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_held_out_f1_score_exceeds_threshold(
    spark, large_dir, query, label, rare_class
):
    held_out_df = query(spark, large_dir).where("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    pairs = collect_tuples(labelled_df.select(label, "predicted"))
    true_positives = pairs.count((rare_class, rare_class))
    misclassified = pairs.count((0, 1)) + pairs.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.9


def test_held_out_documents_do_not_leak_into_language_model_training(
    spark, tmp_path_factory
):
    held_out_ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 10 == 0]
    results = []
    for held_out_text in ("first secret", "other words entirely"):
        rows = [
            (n, held_out_text if n in held_out_ids[1:] else prose(n, 30))
            for n in range(60)
        ]
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)
        scored_df = queries.language_model_scores(spark, data_dir)
        assert_rows_equal(
            scored_df.where("held_out").select("doc_id"), zip(held_out_ids)
        )
        results.append(scored_df.where(~F.col("doc_id").isin(held_out_ids[1:])))
    assert_rows_equal(*results)


def test_personal_data_report_returns_counts_digest_and_spans(spark, tmp_path):
    # The address and the account number are synthetic.
    rows = [(1, "é 1.2.3.4@a.b GB82WEST12345698765432"), (2, None)]
    required_spans = "email:2:13,ip:2:9"
    assert_rows_equal(
        queries.personal_data_report(spark, write_corpus(tmp_path, documents=rows)),
        [
            (
                1,
                1,
                1,
                0,
                0,
                sha256(required_spans.encode()).hexdigest(),
                f"{required_spans},iban:14:36",
            ),
            (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
        ],
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = prose(-1000, 40)
    texts = {n: (prose if n % 4 else rude)(n, 30 + n % 90) for n in range(300)}
    # The email address is synthetic.
    texts |= {
        300: prose(300, 200),
        301: replace_every_nth_word(prose(300, 200), 200),
        302: texts[4],
    }
    texts |= {
        303: f"{prose(303, 50)} {replace_every_nth_word(benchmark_text, 8)}",
        304: "ka lo mi someone@mail.test nu",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    labels = [(n, 1, int(n % 4 == 0)) for n in range(300)]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])
    rows = [*texts.items(), (None, "no id"), (1, texts[1])]
    docs_df = table(spark, rows, CORPUS_SCHEMAS["documents"])

    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, data_dir), f"{data_dir}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, dropped_by_stage[name] = output_df, sorted(
            row.doc_id for row in dropped_df.collect()
        )
    assert dropped_by_stage == {
        "toxicity": [*range(0, 300, 4), 302],
        "near_duplicates": [1, 301, 401, 402],
        "decontamination": [303],
        "pii": [],
    }
    masked_df = docs_df.where("doc_id IN (304, 400)").select("text", "n_chars")
    assert_rows_equal(masked_df, [("ka lo mi <EMAIL> nu", 19), (None, None)])
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_rows_equal(
        chunks_df.where("start = 0").select("doc_id"), docs_df.select("doc_id")
    )
