"""Tests for the quality classifier, using synthetic clean and corrupted texts."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levelcast.llm.quality import (
    QualitySettings,
    fit_quality,
    score_quality,
    text_features,
)
from levelcast.llm.queries import document_quality
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    fold,
    generate_text,
    read_table_rows,
    word,
)

SMALL_SETTINGS = QualitySettings(slots=1 << 12, shard_examples=40, epochs=3)


def generate_sample_text(doc_id):
    corrupted_texts = [
        generate_text(doc_id, 30).upper().replace(" ", "!! "),
        f"{word(doc_id + 10**6)} " * 30,
    ]
    return (
        corrupted_texts[doc_id % 4 // 2]
        if doc_id % 2 == 0
        else f"{generate_text(doc_id, 20)}, {generate_text(-doc_id, 10)}."
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def test_weight_updates_match_reference_ftrl_proximal(spark):
    settings = replace(SMALL_SETTINGS, shard_examples=5, epochs=2)
    _, slots, values = text_features(pa.array(["calm water, calm sky"]), settings)
    z, n = [0.0] * len(slots), [0.0] * len(slots)

    def compute_weight(i):
        if abs(z[i]) <= settings.l1:
            return 0
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return -(z[i] - math.copysign(settings.l1, z[i])) / denominator

    def predict_probability():
        return 1 / (
            1
            + math.exp(
                -sum(compute_weight(i) * value for i, value in enumerate(values))
            )
        )

    for _ in range(10):
        for i, gradient in enumerate((predict_probability() - 1) * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2

    single_doc_df = documents(spark, ["calm water, calm sky"])
    model = fit_quality(single_doc_df, labels(spark, [(0, 1)]), settings)
    assert model.weights[slots] == pytest.approx(
        [compute_weight(i) for i in range(len(slots))], rel=1e-5
    )
    assert np.count_nonzero(model.weights) == len(slots) == 9
    assert collect_by_id(score_quality(single_doc_df, model), "score") == {
        0: pytest.approx(predict_probability(), rel=1e-5)
    }


def test_sharded_training_generalizes_and_is_independent_of_partitioning(spark):
    texts = [generate_sample_text(doc_id) for doc_id in range(300)]
    labels_df = labels(spark, [(n, n % 2) for n in range(200)])
    model, repartitioned_model = (
        fit_quality(documents(spark, texts, num_partitions), labels_df, SMALL_SETTINGS)
        for num_partitions in (1, 5)
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-9)
    scores = collect_by_id(score_quality(documents(spark, texts), model), "score")
    assert [round(scores[doc_id]) for doc_id in range(200, 300)] == [
        doc_id % 2 for doc_id in range(200, 300)
    ]


def test_training_respects_max_examples(spark):
    docs_df = documents(spark, [word(n) for n in range(50)])
    labels_df = labels(spark, [(n, n % 2) for n in range(50)])
    model = fit_quality(
        docs_df,
        labels_df,
        QualitySettings(max_examples=7, shard_examples=7, epochs=1, l1=0),
    )
    assert np.count_nonzero(model.weights[1:]) == 7


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    ).withColumns({"score": F.lit("extra"), "label": F.lit(1)})
    labels_df = labels(
        spark, [(0, 0), (0, 0), (1, None), (4, 1), (5, 7), (None, 1), (99, 1)]
    )
    model = fit_quality(docs_df.union(docs_df), labels_df, SMALL_SETTINGS)
    scores = collect_by_id(score_quality(docs_df, model), "score")

    assert all(0 < score < 1 for score in scores.values())
    assert (
        scores[0]
        == scores[1]
        == scores[2]
        == pytest.approx(1 / (1 + math.exp(-model.weights[0])))
    )
    assert scores[0] < 0.5 < scores[4]
    assert set(
        collect_by_id(
            score_quality(
                docs_df, fit_quality(docs_df, labels_df.limit(0), SMALL_SETTINGS)
            ),
            "score",
        ).values()
    ) == {0.5}
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_document_quality_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(document_quality(spark, medium_dir))
    assert len(predictions) == len(read_table_rows(medium_dir, "documents"))
    for doc_id, row in predictions.items():
        assert (row["held_out"], row["predicted"]) == (
            fold(doc_id, 5) == 0,
            row["score"] >= 0.3,
        )
    for quality in (0, 1):
        class_rows = [
            predictions[row["doc_id"]]
            for row in read_table_rows(medium_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.95
        )
