"""Test the pipeline on injected bad records, and every query on empty and edge-case tables."""

import zlib

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from landledger import scratch
from landledger.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

BENCHMARK_ITEM = text("item", 30)
# Fictitious email address.
EMAIL_ADDRESS = "jo.doe@post.example.org"
QUERIES = [
    queries.quality_verdicts,
    queries.pseudonymized_texts,
    queries.predicted_languages,
    queries.licence_families,
    queries.mix_shares,
    queries.page_texts,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.texts_without_repeats,
    queries.benchmark_contamination,
]


def write_tables(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    tables = {
        "documents": docs_df,
        "pages": docs_df.selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(spark, empty, odd, query):
    empty_df = query(spark, empty)
    edge_case_df = query(spark, odd)
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.collect() == []
    ids = [row[0] for row in edge_case_df.collect()]
    assert sorted(ids, key=str) == sorted((row[0] for row in EDGE_CASE_ROWS), key=str)


def test_assigns_held_out_folds_and_source_weights(spark, odd):
    folds_df = (
        queries.predicted_languages(spark, odd).dropna().select("doc_id", "held_out")
    )
    ids = [row[0] for row in EDGE_CASE_ROWS if row[0]]
    assert_rows(folds_df, [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in ids])
    sources = ["B", "a", "a10", "a2", "￿", "😀", None]
    docs_df = make_documents_df(
        spark, [(1, "", None, source) for source in sources * 2]
    )
    assert_rows(
        queries.build_source_weights(docs_df), zip(sources, [5, 2, 1, 5, 2, 1, 5])
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, text(n, 80), "aa", "web") for n in range(40)]
    bad_rows = [
        (50, "12 34"),
        (51, text(3, 80) + " more"),
        (52, f"{text(52, 300)} {BENCHMARK_ITEM}"),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *clean_rows,
            clean_rows[0],
            *bad_rows,
            (53, f"{text(53, 80)} {EMAIL_ADDRESS}"),
            (54, None),
        ],
    )
    docs_df = queries.read(spark, data_dir)
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append(sorted(row.doc_id for row in dropped_df.collect()))
    assert dropped_ids_by_stage == [[50, 54], [0, 51], [52], []]

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} == {*range(40), 53} and len(
        mixed_rows
    ) in (61, 62)
    assert all(
        row.n_chars == len(row.text) and EMAIL_ADDRESS not in row.text
        for row in mixed_rows
    )
    assert {row.text for row in mixed_rows if row.doc_id < 40} == {
        row[1] for row in clean_rows
    }


def test_empty_corpus_produces_empty_mix(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []
