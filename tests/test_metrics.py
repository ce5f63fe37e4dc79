import numpy as np
import pytest

from levelcast.functions.risk import decision_label, risk_level
from levelcast.operators.metrics import (
    FULL_PRECISION,
    approximate_auc,
    build_classification_report,
    confusion_matrix,
    sweep_cutoffs,
    evaluate,
)
from levelcast.sources.scratch import create_local_df
from tests.brute_force import pairwise_auc
from tests.builders import collect_column, records

LABEL_SCORE_PAIRS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.5),
    (0, 0.5),
    (1, 0.4),
    (0, 0.35),
    (0, 0.2),
    (0, 0.1),
]


def scored(spark, pairs):
    rows = [("valid", int(target), float(score)) for target, score in pairs]
    return create_local_df(spark, rows, "split string, target int, risk_score double")


def test_metrics_match_worked_example(spark):
    [metrics] = records(
        evaluate(scored(spark, LABEL_SCORE_PAIRS), ["split"]).drop("split")
    )
    assert list(metrics.values()) == pytest.approx(
        [8, 3, 2, 1, 2, 0.625, 0.5, 2 / 3, 4 / 7, 23 / 30, 0.4, 1 / 3]
    )


def test_single_class_yields_zero_and_null_metrics(spark):
    [metrics] = records(
        evaluate(scored(spark, LABEL_SCORE_PAIRS[-3:]), ["split"]).drop("split")
    )
    assert list(metrics.values()) == [3, 3, 0, 0, 0, 1, 0, 0, 0, None, 0, None]


def test_classification_report(spark):
    report = {
        row.pop("label"): list(row.values())
        for row in records(
            build_classification_report(
                confusion_matrix(scored(spark, LABEL_SCORE_PAIRS))
            )
        )
    }
    assert report == {
        "0": pytest.approx([0.75, 0.6, 2 / 3, 5]),
        "1": pytest.approx([0.5, 2 / 3, 4 / 7, 3]),
        "accuracy": [0.625, 0.625, 0.625, 8],
        "macro avg": pytest.approx([0.625, 0.633333, 0.619048, 8]),
        "weighted avg": pytest.approx([0.65625, 0.625, 0.630952, 8]),
    }


def test_classification_report_omits_absent_class(spark):
    labels = collect_column(
        build_classification_report(
            confusion_matrix(scored(spark, LABEL_SCORE_PAIRS[-3:]))
        ),
        "label",
    )
    assert labels == ["0", "accuracy", "macro avg", "weighted avg"]


def test_exact_auc_counts_pairs_within_and_across_score_buckets(spark):
    rng = np.random.default_rng(5)
    scores = np.concatenate(
        [
            rng.random(300),
            0.5 + rng.integers(-40_000, 40_000, 300) * 1e-9,
            [0, 0, 1, 1, 1e-12],
        ]
    )
    targets = rng.random(len(scores)) < scores * 0.8 + 0.1
    [auc] = collect_column(
        evaluate(scored(spark, zip(targets, scores, strict=True)), ["split"]), "roc_auc"
    )
    assert auc == pytest.approx(pairwise_auc(targets, scores.round(9)), abs=1e-12)


def test_full_precision_auc_distinguishes_nearly_equal_scores(spark):
    rng = np.random.default_rng(8)
    scores = np.concatenate(
        [
            10.0 ** rng.uniform(-320, 0, 200),
            1 - rng.integers(0, 9, 50) * 2.0**-53,
            [0, 0],
        ]
    )
    targets = rng.random(len(scores)) < 0.5
    [auc] = collect_column(
        evaluate(
            scored(spark, zip(targets, scores, strict=True)), ["split"], FULL_PRECISION
        ),
        "roc_auc",
    )
    assert auc == pytest.approx(pairwise_auc(targets, scores), abs=1e-12)


@pytest.mark.parametrize(
    "low, width", [(0, 1), (0, 1e-6), (1 - 1e-6, 1e-6), (0.6, 1e-5)]
)
def test_approximate_auc_is_accurate_for_narrow_score_ranges(spark, low, width):
    rng = np.random.default_rng(6)
    probabilities = rng.random(800)
    targets = rng.random(800) < probabilities
    scores = low + width * probabilities
    [auc] = collect_column(
        approximate_auc(scored(spark, zip(targets, scores, strict=True)), ["split"]),
        "roc_auc",
    )
    assert auc == pytest.approx(pairwise_auc(targets, scores.round(9)), abs=0.005)


def test_score_equal_to_cutoff_is_predicted_positive(spark):
    scores = [*(np.arange(101) / 100), *np.nextafter(np.arange(1, 101) / 100, 0)]
    sweep = records(
        sweep_cutoffs(
            scored(spark, [(1, score) for score in scores]), ["valid", "test"], "valid"
        )
    )
    for row in sweep:
        expected_positives = (
            sum(score >= row["cutoff_percent"] / 100 for score in scores)
            if row["cutoff_percent"] < 100
            else 0
        )
        assert row["true_positive"] == (
            expected_positives if row["split"] == "valid" else 0
        )
    assert len(sweep) == 202
    assert sorted(
        (row["split"], row["cutoff_percent"]) for row in sweep if row["chosen"]
    ) == [("test", 0), ("valid", 0)]


def test_risk_level_and_decision_label_boundaries(spark):
    scores = [0.349, 0.35, 0.5, 0.649, 0.65, float("nan")]
    scored_df = scored(spark, enumerate(scores))
    classified_df = scored_df.selectExpr(
        "target",
        f"{risk_level('risk_score')} AS band",
        f"{decision_label('risk_score')} AS alarm",
    )
    assert collect_column(classified_df, "band", "target") == [
        "low",
        "medium",
        "medium",
        "medium",
        "high",
        "high",
    ]
    assert collect_column(classified_df, "alarm", "target") == [0, 0, 1, 1, 1, 0]
