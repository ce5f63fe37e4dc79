"""Walk-forward validation of the logistic model with an expanding training window."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import FEATURES, LEVEL_FEATURES
from levelcast.functions.risk import hazard_label, logistic
from levelcast.functions.time import instant, plus_minutes
from levelcast.models.logistic import fit_logistic
from levelcast.operators.labels import HAS_OUTCOME
from levelcast.operators.metrics import FULL_PRECISION, evaluate
from levelcast.operators.quantiles import unpivot_to_series, compute_series_quantiles
from levelcast.operators.timeline import Timeline, collect_timeline
from levelcast.settings import DatasetSettings, LogisticSettings
from levelcast.sources.scratch import materialize, create_local_df

_FOLD_RESULTS_SCHEMA = (
    "fold int, test_start timestamp, train_rows bigint, test_rows bigint, hazard_threshold double, "
    "test_hazards bigint, test_f1 double, test_roc_auc double"
)

Period = tuple[datetime, datetime]


def walk_forward(
    grid: DataFrame, num_folds: int = 4, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Split the distinct timestamps into ``num_folds + 1`` blocks and test on each except the first.

    To prevent label leakage, each fold trains on the bins more than one horizon before its test block,
    and computes its threshold and medians from those bins only. All folds share the same passes over
    the data.
    """
    eligible_df = materialize(grid.filter(HAS_OUTCOME))
    periods = _get_test_periods(collect_timeline(eligible_df), num_folds)
    if not periods:
        return create_local_df(grid.sparkSession, [], _FOLD_RESULTS_SCHEMA)
    labelled_df = _label_folds(eligible_df, periods, settings)
    counts_df = labelled_df.groupBy("fold", "hazard_threshold").agg(
        F.expr("count_if(NOT is_test) AS train_rows"),
        F.expr("count_if(NOT is_test AND target = 1) AS train_hazards"),
        F.expr("count_if(is_test) AS test_rows"),
        F.expr("count_if(is_test AND target = 1) AS test_hazards"),
    )
    fold_counts = counts_df.collect()
    folds_with_both_classes = [
        row.fold for row in fold_counts if 0 < row.train_hazards < row.train_rows
    ]
    test_metrics = (
        _compute_test_metrics(labelled_df, folds_with_both_classes)
        if folds_with_both_classes
        else {}
    )
    results = [
        {
            **row.asDict(),
            "test_start": periods[row.fold][0],
            **test_metrics.get(row.fold, {}),
        }
        for row in sorted(fold_counts)
    ]
    return create_local_df(grid.sparkSession, results, _FOLD_RESULTS_SCHEMA)


def _get_test_periods(timeline: Timeline, num_folds: int) -> dict[int, Period]:
    """Return the first and last timestamp of each fold's test block, omitting empty blocks."""
    starts = [
        -(-block * len(timeline) // (num_folds + 1)) for block in range(num_folds + 2)
    ]
    non_empty_folds = [
        fold for fold in range(1, num_folds + 1) if starts[fold] < starts[fold + 1]
    ]
    return {
        fold: (timeline.at(starts[fold]), timeline.at(starts[fold + 1] - 1))
        for fold in non_empty_folds
    }


def _label_folds(
    df: DataFrame, periods: Mapping[int, Period], settings: DatasetSettings
) -> DataFrame:
    """Replicate each row for every ``fold`` that uses it, then label and impute it with that fold's statistics."""
    stack_args = ", ".join(
        f"{fold}, CASE WHEN {plus_minutes('time', settings.horizon_minutes)} < {instant(test_start)} THEN false "
        f"WHEN time >= {instant(test_start)} AND time <= {instant(test_end)} THEN true END"
        for fold, (test_start, test_end) in periods.items()
    )
    folds_df = df.selectExpr(
        "*", f"stack({len(periods)}, {stack_args}) AS (fold, is_test)"
    ).filter("is_test IS NOT NULL")

    num_features = len(LEVEL_FEATURES)
    series = unpivot_to_series(
        folds_df.filter("NOT is_test"), LEVEL_FEATURES, first=f"fold * {num_features}"
    )
    quantiles = compute_series_quantiles(series, [0.5, settings.hazard_percentile])
    fold_stats = []
    for fold in periods:
        feature_quantiles = [
            quantiles.get(fold * num_features + index, (0.0, None))
            for index in range(num_features)
        ]
        medians, upper_quantiles = zip(*feature_quantiles, strict=True)
        fold_stats.append(
            (fold, upper_quantiles[LEVEL_FEATURES.index("level_signal")], medians)
        )

    lookup_df = create_local_df(
        df.sparkSession,
        fold_stats,
        "fold int, hazard_threshold double, medians array<double>",
    )
    imputed_columns = {
        name: F.expr(f"coalesce({name}, medians[{index}])")
        for index, name in enumerate(LEVEL_FEATURES)
    }
    target = F.expr(hazard_label("future_level", "hazard_threshold"))
    return folds_df.join(F.broadcast(lookup_df), "fold").withColumns(
        {**imputed_columns, "target": target}
    )


def _compute_test_metrics(
    labelled_df: DataFrame, folds: Sequence[int]
) -> dict[int, dict[str, Any]]:
    settings_by_fold = dict.fromkeys(folds, LogisticSettings())
    fits = fit_logistic(
        labelled_df.filter("NOT is_test").withColumnRenamed("fold", "problem"),
        settings_by_fold,
    )
    coefficients = [
        (fold, fit.model.weights, fit.model.intercept) for fold, fit in fits.items()
    ]
    models = create_local_df(
        labelled_df.sparkSession,
        coefficients,
        "fold int, weights array<double>, intercept double",
    )
    score_expr = logistic(
        [f"weights[{index}]" for index in range(len(FEATURES))], "intercept", FEATURES
    )
    scored_df = (
        labelled_df.filter("is_test")
        .join(F.broadcast(models), "fold")
        .withColumn("risk_score", F.expr(score_expr))
    )
    metric_rows = evaluate(scored_df, ["fold"], FULL_PRECISION).collect()
    return {
        row.fold: {"test_f1": row.f1_score, "test_roc_auc": row.roc_auc}
        for row in metric_rows
    }
