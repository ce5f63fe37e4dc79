"""Test the training queries against reference fits and metrics computed in memory from the SQL dataset."""

import numpy as np
import pandas as pd
import pytest

from levelcast.columns import FEATURES, LEVEL_FEATURES
from levelcast.queries import (
    drift_sql,
    evaluation_sql,
    files_sql,
    live_sql,
    stations_sql,
    training,
)
from levelcast.sources.csv import read_csv
from levelcast.sources.files import SharedPath
from levelcast.sources.model_store import ModelStore
from tests.brute_force import (
    fit_reference_logistic,
    f1_score,
    logistic_objective,
    pairwise_auc,
    predict_probabilities,
)
from tests.comparison import assert_same_rows, spark_to_pandas, sql_to_pandas

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def matrix(small_dir):
    return sql_to_pandas(stations_sql.FEATURE_MATRIX, small_dir)


def compute_reference_logistic_scores(train, rows, c=1.0):
    medians = train[FEATURE_COLUMNS].median().fillna(0)
    return predict_probabilities(
        rows[FEATURE_COLUMNS].fillna(medians),
        *fit_reference_logistic(
            train[FEATURE_COLUMNS].fillna(medians), train.target, c
        ),
    )


def get_splits(rows):
    return (rows[rows.split == name] for name in ("train", "valid", "test"))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_fit_logistic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, _, _ = get_splits(sql_to_pandas(stations_sql.FEATURE_MATRIX, data_dir))
    fit = spark_to_pandas(training.fit_logistic_regression(spark, data_dir)).set_index(
        "term"
    )

    objective = logistic_objective(
        train[FEATURE_COLUMNS],
        train.target,
        fit.coefficient[FEATURE_COLUMNS],
        fit.coefficient["intercept"],
    )
    assert fit.objective.to_numpy() == pytest.approx(objective)
    assert objective <= 1.0001 * logistic_objective(
        train[FEATURE_COLUMNS],
        train.target,
        *fit_reference_logistic(train[FEATURE_COLUMNS], train.target),
    )
    assert set(fit.train_rows) == {len(train)}
    unimputed_train, _, _ = get_splits(
        sql_to_pandas(stations_sql.LABELLED_ROWS, data_dir)
    )
    assert fit.fill_value[FEATURE_COLUMNS].to_numpy() == pytest.approx(
        unimputed_train[FEATURE_COLUMNS].median().to_numpy(), abs=1e-9
    )


def test_fit_random_forest_generalizes_to_held_out_rows(spark, medium_dir):
    labels = sql_to_pandas(stations_sql.HAZARD_LABELS, medium_dir)
    scored = spark_to_pandas(training.fit_random_forest(spark, medium_dir)).merge(
        labels, on=["station_id", "time", "split", "target"]
    )

    assert len(scored) == (labels.split != "train").sum()
    assert (scored.predicted_label == (scored.predicted_probability >= 0.5)).all()
    for _, rows in scored.groupby("split"):
        assert (
            pairwise_auc(rows.target, rows.predicted_probability)
            > pairwise_auc(rows.target, rows.level_signal) - 0.02
        )


def test_forest_feature_importance(spark, small_dir):
    ranking = spark_to_pandas(
        training.forest_feature_importance(spark, small_dir)
    ).sort_values("place")
    assert list(ranking.sort_values("feature_position").feature) == FEATURE_COLUMNS
    assert ranking.importance.is_monotonic_decreasing and ranking.importance.min() >= 0
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance[ranking.feature.isin(LEVEL_FEATURES)].sum() > 0.5


def test_tune_models(spark, small_dir, matrix):
    train, valid, _ = get_splits(matrix)
    results = spark_to_pandas(training.tune_models(spark, small_dir)).sort_values(
        "candidate"
    )

    assert list(results.max_depth.fillna(0)) == [0, 0, 0, 5, 10]
    assert list(results.is_best) == [
        position == results.valid_f1.argmax() for position in range(5)
    ]
    for result in results.head(3).itertuples():
        assert result.valid_roc_auc == pytest.approx(
            pairwise_auc(
                valid.target, compute_reference_logistic_scores(train, valid, result.c)
            ),
            abs=1e-3,
        )
    assert results.valid_roc_auc.min() > 0.9


def test_walk_forward_validation(spark, small_dir):
    rows = sql_to_pandas(stations_sql.LABELLED_ROWS, small_dir)
    fold_ids = 5 * rows.time_rank // rows.time.nunique()
    folds = spark_to_pandas(training.walk_forward_validation(spark, small_dir))

    assert sorted(folds.fold) == [1, 2, 3, 4]
    for fold in folds.itertuples():
        is_train = rows.time < rows.time[fold_ids == fold.fold].min() - pd.Timedelta(
            minutes=30
        )
        threshold = rows.level_signal[is_train].quantile(0.9)
        relabelled = rows.assign(
            target=(rows.future_level >= threshold - 1e-9).astype(int)
        )
        train = relabelled[is_train]
        test = relabelled[fold_ids == fold.fold]
        assert fold[2:7] == (
            test.time.min(),
            len(train),
            len(test),
            pytest.approx(threshold),
            test.target.sum(),
        )
        scores = compute_reference_logistic_scores(train, test)
        assert fold.test_roc_auc == pytest.approx(
            pairwise_auc(test.target, scores), abs=2e-3
        )
        assert fold.test_f1 == pytest.approx(f1_score(test.target, scores), abs=0.02)


def test_station_models(spark, small_dir, matrix):
    labels_with_thresholds = sql_to_pandas(stations_sql.HAZARD_LABELS, small_dir).merge(
        sql_to_pandas(stations_sql.STATION_THRESHOLDS, small_dir)
    )
    train, _, _ = get_splits(
        matrix.merge(
            labels_with_thresholds[
                ["station_id", "time", "future_level", "own_threshold"]
            ]
        )
    )
    models = spark_to_pandas(training.station_models(spark, small_dir)).set_index(
        "station_id"
    )

    assert sorted(models.index) == sorted(set(train.station_id))
    for station, rows in train.groupby("station_id"):
        model = models.loc[station]
        labels = (rows.future_level >= rows.own_threshold - 1e-9).astype(int)
        assert (model.train_rows, model.train_hazards, model.fitted) == (
            len(rows),
            labels.sum(),
            labels.nunique() == 2,
        )
        if model.fitted:
            assert model.objective == pytest.approx(
                logistic_objective(
                    rows[FEATURE_COLUMNS], labels, model.weights, model.intercept
                )
            )
            assert model.objective <= 1.0001 * logistic_objective(
                rows[FEATURE_COLUMNS],
                labels,
                *fit_reference_logistic(rows[FEATURE_COLUMNS], labels),
            )


def test_score_live_station_models(spark, small_dir, matrix):
    latest = (
        sql_to_pandas(stations_sql.FEATURE_ROWS, small_dir)
        .sort_values("time")
        .groupby("station_id")
        .tail(1)
    )
    latest = latest.dropna(subset=FEATURE_COLUMNS).set_index("station_id")
    thresholds = sql_to_pandas(stations_sql.STATION_THRESHOLDS, small_dir).set_index(
        "station_id"
    )
    models = (
        spark_to_pandas(training.station_models(spark, small_dir))
        .query("fitted")
        .set_index("station_id")
    )
    scored = spark_to_pandas(training.score_live_station_models(spark, small_dir))
    pooled_scores = pd.Series(
        compute_reference_logistic_scores(next(get_splits(matrix)), latest),
        latest.index,
    )

    assert sorted(scored.station_id) == sorted(latest.index) and set(
        scored.model_scope
    ) == {"station", "pooled"}
    for row in scored.itertuples():
        station = row.station_id
        features = latest.loc[[row.station_id], FEATURE_COLUMNS]
        assert (row.time, row.model_scope == "station") == (
            latest.time[station],
            station in models.index,
        )
        assert [row.risk_score] == pytest.approx(
            predict_probabilities(features, row.weights, row.intercept)
        )
        if station in models.index:
            assert row.hazard_threshold == pytest.approx(
                thresholds.own_threshold[station]
            )
            assert row.weights == pytest.approx(models.weights[station], abs=1e-3)
        else:
            assert row.hazard_threshold == pytest.approx(
                thresholds.pooled_threshold.max()
            )
            assert row.risk_score == pytest.approx(pooled_scores[station], abs=1e-3)


def test_retrain_live_then_report_reads_saved_artifacts_and_resumes(
    spark, small_dir, tmp_path
):
    dataset = sql_to_pandas(live_sql.LIVE_TRAINING_DATASET, small_dir)
    train, _, test = get_splits(dataset)
    live_stats = (
        sql_to_pandas(drift_sql.DRIFT_REPORT, small_dir)
        .set_index("name")
        .loc["live_raw_value"]
    )
    first_result = training.retrain_live_then_report(
        spark, small_dir, work_dir=str(tmp_path)
    )
    [report] = spark_to_pandas(first_result).itertuples(index=False)

    threshold = train.level_signal.quantile(0.9)
    median = dataset.level_signal.median()
    assert report[:5] == (
        "raw_value",
        pytest.approx(threshold),
        len(train),
        len(test),
        test.target.sum(),
    )
    assert report[-6:-1] == pytest.approx(
        (
            len(dataset),
            median,
            live_stats["count"],
            live_stats.p50,
            live_stats.p50 / median,
        )
    )
    assert report.roc_auc == pytest.approx(
        pairwise_auc(test.target, compute_reference_logistic_scores(train, test)),
        abs=2e-3,
    )
    assert_same_rows(
        training.retrain_live_then_report(spark, small_dir, work_dir=str(tmp_path)),
        first_result,
    )
    assert len(ModelStore(spark, str(tmp_path / "model")).versions()) == 1


def test_train_on_live_readings(spark, small_dir):
    train, _, test = get_splits(
        sql_to_pandas(live_sql.LIVE_TRAINING_DATASET, small_dir)
    )
    live_features = sql_to_pandas(live_sql.LIVE_FEATURES, small_dir).sort_values(
        "station_id"
    )
    scored = spark_to_pandas(
        training.train_on_live_readings(spark, small_dir)
    ).sort_values("station_id")

    assert list(scored.station_id) == list(live_features.station_id)
    assert set(scored.train_rows) == {len(train)}
    assert scored.hazard_threshold.to_numpy() == pytest.approx(
        train.level_signal.quantile(0.9)
    )
    np.testing.assert_allclose(
        scored.risk_score,
        compute_reference_logistic_scores(train, live_features),
        atol=1e-3,
    )
    np.testing.assert_allclose(
        scored.test_roc_auc,
        pairwise_auc(test.target, compute_reference_logistic_scores(train, test)),
        atol=2e-3,
    )


def test_retrain_and_promote(spark, small_dir, matrix):
    train, valid, test = get_splits(matrix)
    _, served_scores, _ = get_splits(
        sql_to_pandas(
            f"SELECT split, target, risk_score FROM ({evaluation_sql.SCORED_ROWS})",
            small_dir,
        )
    )
    [result] = spark_to_pandas(
        training.retrain_and_promote(spark, small_dir)
    ).itertuples()

    assert (result.train_rows, result.valid_rows, result.test_rows) == (
        len(train),
        len(valid),
        len(test),
    )
    assert result.served_valid_f1 == pytest.approx(
        f1_score(served_scores.target, served_scores.risk_score)
    )
    assert result.new_valid_f1 == pytest.approx(
        f1_score(valid.target, compute_reference_logistic_scores(train, valid))
    )
    assert result.promoted == (result.new_valid_f1 > result.served_valid_f1)
    assert result.final_valid_f1 == max(result.new_valid_f1, result.served_valid_f1)


def test_train_and_select(spark, small_dir):
    train, valid, test = get_splits(
        sql_to_pandas(files_sql.BUILD_TRAINING_DATASET, small_dir)
    )
    results = spark_to_pandas(training.train_and_select(spark, small_dir)).set_index(
        "model"
    )

    assert sorted(results.index) == ["logistic_regression", "random_forest"]
    assert (
        list(results.is_best) == [True, False]
        and results.valid_f1.is_monotonic_decreasing
    )
    assert set(results.train_rows) == {len(train)}
    assert results.hazard_threshold.to_numpy() == pytest.approx(
        train.level_signal.quantile(0.9)
    )
    assert results.valid_f1["logistic_regression"] == pytest.approx(
        f1_score(valid.target, compute_reference_logistic_scores(train, valid))
    )
    for metric, rows in {"valid_roc_auc": valid, "test_roc_auc": test}.items():
        assert (
            results[metric].min() >= pairwise_auc(rows.target, rows.level_signal) - 0.05
        )


def test_train_then_serve_passes_artifacts_between_stages_and_resumes(
    spark, small_dir, tmp_path
):
    first_result = training.train_then_serve(
        spark, small_dir, work_dir=str(tmp_path)
    ).toArrow()
    predictions = first_result.to_pandas()

    rows_per_station = sql_to_pandas(
        files_sql.INGEST_STATION_FILES, small_dir
    ).station_id.value_counts()
    assert set(predictions.station_id[predictions.source == "file"]) == set(
        rows_per_station.index[rows_per_station >= 6]
    )
    assert set(predictions.station_id[predictions.source == "live"]) == set(
        sql_to_pandas(live_sql.SCORE_LIVE, small_dir).station_id
    )
    best_result = read_csv(spark, str(tmp_path / "model_results")).first()
    evidence = SharedPath(spark, str(tmp_path / "evidence_report.json")).read_json()
    assert (
        set(predictions.model_name) == {best_result.model} == {evidence["model_name"]}
    )
    assert evidence["metrics"]["f1_score"] == float(best_result.test_f1)
    assert (tmp_path / "drift_report.json").exists() and (
        tmp_path / "prediction_log"
    ).exists()

    assert_same_rows(
        training.train_then_serve(spark, small_dir, work_dir=str(tmp_path)),
        first_result,
    )
    store = ModelStore(spark, str(tmp_path / "model"))
    assert (len(store.versions()), store.load().metadata.num_csv_files) == (1, 9)
