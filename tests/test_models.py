"""Test the classifiers on synthetic signals."""

import json
import math
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from levelcast.columns import FEATURES
from levelcast.models.bundle import ModelMetadata
from levelcast.models.forest import ForestModel
from levelcast.models.logistic import fit_logistic
from levelcast.models.newton import NewtonSearch, fit_in_memory, loss_terms
from levelcast.models.per_station import fit_station_models
from levelcast.models.training import (
    OneClassError,
    Trainer,
    evaluate_held_out,
    rank_results,
)
from levelcast.operators.features import grid_features
from levelcast.operators.labels import label_hazards
from levelcast.plans.training import retrain_and_promote, select_model
from levelcast.plans.walk_forward import walk_forward
from levelcast.settings import ForestSettings, LogisticSettings
from levelcast.sources.files import SharedPath
from levelcast.sources.model_store import ModelStore
from levelcast.sources.scratch import materialize, create_local_df
from tests.brute_force import (
    fit_reference_logistic,
    logistic_objective,
    predict_probabilities,
)
from tests.builders import (
    collect_column,
    make_level_bundle,
    model_folder,
    readings,
    records,
)
from tests.comparison import assert_same_rows, spark_to_pandas

SMALL_FOREST = ForestSettings(trees=12, max_depth=6)


@pytest.fixture(scope="module")
def tides(spark):
    noise = np.random.default_rng(1).normal(0, 1, (3, 700))
    rows = [
        (f"s{s}", 5 * n, 50 + 30 * math.sin(n / 9 + s) + noise[s, n])
        for s in range(3)
        for n in range(700)
    ]
    return label_hazards(grid_features(readings(spark, rows)))


@pytest.fixture(scope="module")
def trainer(tides):
    return Trainer.of(tides)


@pytest.fixture(scope="module")
def bundles(trainer):
    return trainer.fit([LogisticSettings(), SMALL_FOREST])


@pytest.mark.parametrize("warm_up_rows", [20, 10**6])
def test_logistic_fit_converges_regardless_of_warm_start(trainer, warm_up_rows):
    problems = {0: LogisticSettings(c=0.001), 1: LogisticSettings(c=1.0)}
    train_df = trainer.matrix.withColumn(
        "problem", F.explode(F.lit([0, 1]))
    ).repartition(3)
    train_pdf = spark_to_pandas(trainer.matrix)
    features = train_pdf[list(FEATURES)]
    targets = train_pdf.target
    for problem_id, fit in fit_logistic(
        train_df, problems, warm_up_rows=warm_up_rows
    ).items():
        c = problems[problem_id].c
        assert fit.objective == pytest.approx(
            logistic_objective(
                features, targets, fit.model.weights, fit.model.intercept, c
            )
        )
        assert fit.objective == pytest.approx(
            logistic_objective(
                features, targets, *fit_reference_logistic(features, targets, c), c
            ),
            rel=1e-5,
        )


@pytest.mark.parametrize("error_code", [-999.0, 1e6, 2.0**32])
def test_logistic_fit_converges_quickly_with_error_code_outlier(spark, error_code):
    levels = [
        (
            "a",
            5 * n,
            error_code if n == 700 else 50 + 30 * math.sin(n / 9) + n * 7919 % 13,
        )
        for n in range(6000)
    ]
    trainer = Trainer.of(label_hazards(grid_features(readings(spark, levels))))
    [fit] = fit_logistic(
        trainer.matrix.withColumn("problem", F.lit(0)), {0: LogisticSettings()}, 800
    ).values()

    train_pdf = spark_to_pandas(trainer.matrix)
    matrix = np.vstack(
        [train_pdf[list(FEATURES)].to_numpy().T, np.ones(len(train_pdf))]
    )
    assert fit.passes <= 12
    assert fit.objective == pytest.approx(
        fit_in_memory(matrix, train_pdf.target.to_numpy(), 1.0, 1000)[1], rel=1e-4
    )


def test_both_models_learn_synthetic_signal(tides, bundles):
    for result in evaluate_held_out(tides, bundles):
        assert result["test_roc_auc"] > 0.9
        assert result["valid_f1"] > 0.5


def test_save_load_round_trip_preserves_scores(spark, tides, bundles, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    for bundle in bundles:
        store.save(bundle)
        loaded = store.load()
        assert (loaded.metadata, loaded.fit_settings) == (
            bundle.metadata,
            bundle.fit_settings,
        )
        assert_same_rows(
            loaded.score(tides.grid), bundle.score(tides.grid), tolerance=0
        )
    assert list(
        json.loads((tmp_path / store.latest().subfolder / "metadata.json").read_text())
    ) == [
        *(
            "main_signal",
            "resample_rule",
            "prediction_horizon_steps",
            "prediction_horizon_minutes",
            "hazard_percentile",
        ),
        *("hazard_threshold", "feature_columns", "best_model_name", "num_csv_files"),
    ]


def test_converted_forest_matches_mllib_scores(spark, trainer, tmp_path):
    vectors_df = trainer.matrix.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    mllib_model = RandomForestClassifier(
        labelCol="target", numTrees=7, maxDepth=8, seed=1
    ).fit(vectors_df)
    converted_probability = ForestModel.from_mllib(spark, mllib_model).probability(
        FEATURES
    )
    max_difference = F.max(
        F.abs(vector_to_array("probability")[1] - converted_probability)
    )
    # Reload to drop the training summary: it references the session, which is not serializable after observing a metric.
    mllib_model.save(str(tmp_path / "grown"))
    loaded = RandomForestClassificationModel.load(str(tmp_path / "grown"))
    assert loaded.transform(vectors_df).select(max_difference).first()[0] < 1e-12


def test_forest_is_deterministic_for_fixed_seed(trainer, bundles):
    repartitioned_trainer = replace(trainer, matrix=trainer.matrix.repartition(5))
    assert (
        repartitioned_trainer.forest(SMALL_FOREST).model.to_document()
        == bundles[1].classifier.to_document()
    )


def test_truncated_forest_uses_internal_node_probabilities(spark):
    def make_node(probability, feature=None, threshold=None, left=None, right=None):
        return {
            "feature": feature,
            "threshold": threshold,
            "left_child": left,
            "right_child": right,
            "probability": probability,
        }

    forest = ForestModel.from_trees(
        [
            [
                make_node(0.5, "x", 1.0, 1, 2),
                make_node(0.1),
                make_node(0.7, "x", 2.0, 3, 4),
                make_node(0.6),
                make_node(0.8),
            ]
        ],
        ["x"],
    )
    df = create_local_df(spark, [(1.0,), (2.0,), (3.0,)], "x double")
    for depth, expected in enumerate(
        [[0.5, 0.5, 0.5], [0.1, 0.7, 0.7], [0.1, 0.6, 0.8]]
    ):
        assert (
            collect_column(
                df.withColumn("p", forest.cut_at(depth).probability(["x"])), "p", "x"
            )
            == expected
        )


def test_extreme_levels_produce_valid_probabilities(spark):
    features_df = grid_features(
        readings(spark, [("high", 0, 1e100), ("low", 0, -1e100), ("none", 0, None)])
    )
    assert collect_column(
        make_level_bundle(50).score(features_df), "risk_score", "station_id"
    ) == [1, 0, 0.5]


def test_default_forest_has_expected_tree_count_depth_and_leaf_size(
    spark, trainer, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "levelcast.models.forest.scratch_folder", lambda *_: f"{tmp_path}/{uuid4()}"
    )
    noisy_trainer = replace(
        trainer,
        matrix=trainer.matrix.withColumn(
            "target", F.expr("pmod(hash(station_id, time), 2)")
        ),
    )
    forest = noisy_trainer.forest().model

    assert len(forest.roots) == 300
    assert (forest.cut_at(10).feature == forest.feature).all() and (
        forest.cut_at(9).feature != forest.feature
    ).any()
    # Per-node bootstrap row counts are only available in MLlib's saved model files.
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("*/data")))
        .selectExpr("min(nodeData.rawCount)")
        .first()[0]
        == 5
    )


def test_forest_is_independent_of_cluster_parallelism(trainer, monkeypatch):
    forests = []
    for num_cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        forests.append(
            replace(trainer, matrix=trainer.matrix.repartition(num_cores))
            .forest(SMALL_FOREST)
            .model
        )
    assert forests[0].to_document() == forests[1].to_document()


def test_max_bins_and_max_rows_are_configurable(trainer):
    def get_max_threshold_count(**overrides):
        forest = trainer.forest(
            replace(SMALL_FOREST, features_per_split=19, **overrides)
        ).model
        return max(
            len(set(forest.threshold[forest.feature == feature_index]))
            for feature_index in range(len(FEATURES))
        )

    assert (
        get_max_threshold_count(max_bins=4) <= 3 < get_max_threshold_count(max_bins=256)
    )
    assert (
        get_max_threshold_count(max_rows=40, min_leaf_rows=60)
        == 0
        < get_max_threshold_count(min_leaf_rows=60)
    )


def test_training_rejects_single_class_data(spark):
    constant_df = grid_features(readings(spark, [("a", 0, 1.0), ("a", 200, 1.0)]))
    with pytest.raises(OneClassError):
        Trainer.of(label_hazards(constant_df))
    folds = records(walk_forward(constant_df), "fold")
    assert [
        (fold["train_rows"], fold["test_f1"], fold["test_roc_auc"]) for fold in folds
    ] == [(n, None, None) for n in (1, 8, 15, 22)]


def test_walk_forward_omits_folds_with_empty_block(spark):
    folds = records(
        walk_forward(grid_features(readings(spark, [("a", 0, 1.0), ("a", 40, 2.0)]))),
        "fold",
    )
    assert [
        (fold["fold"], fold["train_rows"], fold["hazard_threshold"]) for fold in folds
    ] == [(1, 0, None), (3, 0, None)]


def test_rank_results_breaks_ties_by_candidate_order():
    results = rank_results(
        [{"valid_f1": 0.1, "test_f1": 1.0}, {"valid_f1": 0.5}, {"valid_f1": 0.5}]
    )
    assert [(result["place"], result["is_best"]) for result in results] == [
        (3, False),
        (1, True),
        (2, False),
    ]


def test_saved_best_model_reproduces_metrics(spark, tides, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    best_bundle, results_df = select_model(
        tides, [LogisticSettings(c=1e-9), LogisticSettings()]
    )
    store.save(best_bundle)
    underfit_result, best_result = records(results_df, "candidate")
    assert (
        underfit_result["is_best"],
        best_result["is_best"],
        store.load().fit_settings["c"],
    ) == (False, True, 1.0)
    [reloaded_result] = evaluate_held_out(tides, [store.load()])
    assert reloaded_result == {name: best_result[name] for name in reloaded_result}


def test_only_a_better_model_is_promoted(spark, tides, tmp_path):
    store = ModelStore(
        spark, model_folder(spark, tmp_path, make_level_bundle(threshold=500))
    )
    [first_run] = records(retrain_and_promote(tides, store))
    [second_run] = records(retrain_and_promote(tides, store))
    assert (
        first_run["promoted"]
        and first_run["final_valid_f1"]
        == first_run["new_valid_f1"]
        > first_run["served_valid_f1"]
    )
    assert (
        not second_run["promoted"]
        and second_run["final_valid_f1"] == first_run["final_valid_f1"]
    )
    assert len(store.versions()) == 2


def test_interrupted_save_preserves_served_model(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, model_folder(spark, tmp_path, make_level_bundle(1)))
    original_write_json = SharedPath.write_json

    def fail_on_metadata_write(path, *args, **kwargs):
        if str(path).endswith("metadata.json"):
            raise OSError("stopped")
        original_write_json(path, *args, **kwargs)

    monkeypatch.setattr(SharedPath, "write_json", fail_on_metadata_write)
    with pytest.raises(OSError, match="stopped"):
        store.save(make_level_bundle(2))
    assert store.load() == make_level_bundle(1)


def test_missing_metadata_keys_use_defaults():
    metadata = ModelMetadata.from_document(
        {"feature_columns": ["hour"], "prediction_horizon_minutes": 30, "note": ""}
    )
    assert (metadata.main_signal, metadata.step_minutes, metadata.hazard_threshold) == (
        "level",
        5,
        None,
    )
    assert metadata.best_model_name == "phase1_model"


def test_newton_search_resumes_from_serialized_state():
    rng = np.random.default_rng(5)
    matrix = np.vstack([rng.normal(size=(2, 200)), np.ones(200)])
    targets = rng.integers(0, 2, 200)
    baseline, restored = (
        NewtonSearch(np.zeros(3), np.eye(3), 1.0, 20) for _ in range(2)
    )
    while not baseline.done:
        restored = NewtonSearch.from_json(restored.to_json())
        for search in (baseline, restored):
            search.advance(loss_terms(matrix, targets, search.trial, search.whitening))
    assert restored.done and restored.to_json() == baseline.to_json()


def test_distributed_fit_matches_single_task_fit_for_large_stations(trainer):
    train_df = trainer.matrix.where("station_id != 's1' OR hour < 12").where(
        "station_id != 's2' OR target = 0"
    )
    single_task_df, distributed_df = (
        materialize(fit_station_models(train_df, task_rows=limit))
        for limit in (10**6, 400)
    )
    assert collect_column(single_task_df, "fitted", "station_id") == [True, True, False]
    assert_same_rows(
        distributed_df.drop("weights", "intercept"),
        single_task_df.drop("weights", "intercept"),
        tolerance=1e-8,
    )
    features = spark_to_pandas(train_df.where("station_id = 's0'"))[list(FEATURES)]
    models = (
        df.where("station_id = 's0'").first() for df in (distributed_df, single_task_df)
    )
    np.testing.assert_allclose(
        *(
            predict_probabilities(features, model.weights, model.intercept)
            for model in models
        ),
        atol=1e-4,
    )
