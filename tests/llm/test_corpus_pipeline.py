"""Tests for the corpus pipeline, using a synthetic corpus with cases injected for each stage."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import collect_by_id, generate_text, read_texts_by_id

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

BENCHMARK_ITEM = f"{generate_text(500, 25)}. {generate_text(501, 10)}."
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)}
INJECTED_DOCS = {
    20: None,
    21: "12345 !!!",
    22: "Совсем другой язык",
    **{
        doc_id: f"{generate_text(doc_id, 200)}\nPage {doc_id} of 99, all rights reserved"
        for doc_id in (30, 31, 32)
    },
    33: "Page 4 of 99, all rights reserved",
    40: CLEAN_DOCS[1].upper(),
    50: f"{generate_text(50, 300)} {BENCHMARK_ITEM}",
    60: generate_text(60, 20_000),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [
        (n, text, "ka" if n < 10 else None, None, text and len(text))
        for n, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, data_dir):
    extra_cols = dict.fromkeys(
        ["row", "score", "lang_pred", "dropped_lines", "component_id"], F.lit("extra")
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        extra_cols
    )
    docs_df, dtypes, dropped_ids = (
        docs_df.union(docs_df.filter("doc_id = 2")),
        docs_df.dtypes,
        [],
    )
    for _, stage in STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs_df, data_dir).toArrow())
        assert output_df.dtypes == dtypes and output_df.select(
            *extra_cols
        ).distinct().collect() == [("extra",) * len(extra_cols)]
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = output_df

    assert dropped_ids == [[20, 21, 22], [33], [40], [50]]
    assert collect_by_id(docs_df.distinct(), "text") == CLEAN_DOCS | {
        n: generate_text(n, 200) for n in (30, 31, 32)
    } | {60: INJECTED_DOCS[60]}
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_packs_retained_documents(spark, data_dir):
    chunks = run(spark, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {*CLEAN_DOCS, 30, 31, 32, 60}
    assert all(
        len(chunk.ids) == 4 * chunk.length <= 4 * (2048 - chunk.offset)
        for chunk in chunks
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert all(stage(spark, empty_df, data_dir).collect() == [] for _, stage in STAGES)


def test_retains_most_documents_in_typical_corpus(spark, small_dir):
    retained_count = run(spark, small_dir).filter("piece = 0").count()
    assert 0.85 < retained_count / len(read_texts_by_id(small_dir)) < 0.97
