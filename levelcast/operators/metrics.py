"""Classification metrics for rows with a binary ``target`` and a ``risk_score``.

Metrics accept grouping keys, so every model, split or station can be evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.functions.risk import (
    decision_label,
    hazard_label,
    meets_threshold,
    risk_level,
)
from levelcast.functions.sql import BEFORE_CURRENT_ROW, double, over
from levelcast.settings import RiskBands
from levelcast.sources.scratch import materialize, create_local_df

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {
    "true_negative": (0, 0),
    "false_positive": (0, 1),
    "false_negative": (1, 0),
    "true_positive": (1, 1),
}

# When undefined, precision, recall and F1 default to 0; the two error rates are null.
RATE_EXPRS = {
    "accuracy": f"try_divide(true_positive + true_negative, {' + '.join(CONFUSION_CELLS)})",
    "precision": "nvl(try_divide(true_positive, true_positive + false_positive), 0D)",
    "recall": "nvl(try_divide(true_positive, true_positive + false_negative), 0D)",
    "f1_score": "nvl(try_divide(2 * true_positive, 2 * true_positive + false_positive + false_negative), 0D)",
    "false_alarm_rate": "try_divide(false_positive, false_positive + true_negative)",
    "miss_rate": "try_divide(false_negative, false_negative + true_positive)",
}

METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "roc_auc",
    "false_alarm_rate",
    "miss_rate",
)

_POSITIVES = "(false_negative + true_positive)"
_NEGATIVES = "(true_negative + false_positive)"
_TIED_PAIR_CREDIT = f"0.5D * {_POSITIVES} * {_NEGATIVES}"

_SCORE_SCALE = 10**9
_QUANTISED_SCORE = f"floor(risk_score * {_SCORE_SCALE}D + 0.5D)"
_LOG_ODDS = "ln((risk_score + 1e-300) / (1 - risk_score + 1e-300))"

# Hierarchical sort keys for scores, from coarse buckets down to the score itself. Each level has
# bounded cardinality within its parent bucket.
Ranking = tuple[str, ...]

# Rounds scores so that reports on saved models are stable under floating-point noise.
NINE_DECIMALS: Ranking = (f"{_QUANTISED_SCORE} DIV {2**15}", _QUANTISED_SCORE)

# For newly fitted models, whose scores may saturate near 0 or 1 and be indistinguishable at nine decimals.
FULL_PRECISION: Ranking = (
    f"floor({_LOG_ODDS} * {2**9})",
    f"floor({_LOG_ODDS} * {2**30})",
    "risk_score",
)


def confusion_count_exprs(
    target: str, prediction: str, weight: str = "1"
) -> list[Column]:
    """Build aggregate expressions for the four confusion matrix counts. Rows with a null target are excluded."""
    return [
        F.expr(
            f"nvl(sum(if({target} = {actual} AND {prediction} = {predicted}, {weight}, 0)), 0) AS {name}"
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def rate_exprs(*metric_names: str) -> list[str]:
    """Return SQL expressions that compute the given metrics from the confusion matrix counts."""
    return [f"{RATE_EXPRS[name]} AS {name}" for name in metric_names]


def confusion_matrix(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*keys).agg(
        *confusion_count_exprs("target", decision_label("risk_score"))
    )


def evaluate(
    scored: DataFrame, keys: Sequence[str], ranking: Ranking = NINE_DECIMALS
) -> DataFrame:
    """Compute ``bins``, the confusion matrix, all rates and the exact ``roc_auc`` per group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. It is
    null unless both classes are present. To avoid sorting a whole group in one task, rows are counted
    per score, then pairs are counted within narrow score buckets and finally across buckets.
    """
    rank_cols = [f"rank_{level}" for level in range(len(ranking))]
    ranked = scored.withColumns(
        {name: F.expr(expr) for name, expr in zip(rank_cols, ranking, strict=True)}
    )
    totals = confusion_matrix(ranked, [*keys, *rank_cols]).withColumn(
        "wins", F.expr(_TIED_PAIR_CREDIT)
    )
    for depth in reversed(range(len(rank_cols))):
        totals = _merge_partial_auc(
            totals, [*keys, *rank_cols[:depth]], rank_cols[depth]
        )
    return totals.selectExpr(
        *keys,
        f"{_POSITIVES} + {_NEGATIVES} AS bins",
        *CONFUSION_CELLS,
        *rate_exprs("accuracy", "precision", "recall", "f1_score"),
        f"try_divide(wins, double({_POSITIVES}) * {_NEGATIVES}) AS roc_auc",
        *rate_exprs("false_alarm_rate", "miss_rate"),
    )


def approximate_auc(
    scored: DataFrame, keys: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Count ``positives`` and ``negatives`` and estimate ``roc_auc`` within ``tolerance`` from a small histogram.

    Buckets have equal width in log odds to separate scores clustered near 0 or 1. Only pairs in the same
    bucket introduce error; if the error bound exceeds the tolerance, the exact AUC is computed instead.
    """
    bucket_expr = F.expr(
        f"floor(64 * ln((tick + 1) / ({_SCORE_SCALE} - tick + 1))) AS bucket"
    )
    histogram = (
        scored.withColumn("tick", F.expr(_QUANTISED_SCORE))
        .groupBy(*keys, bucket_expr)
        .agg(
            *confusion_count_exprs("target", decision_label("risk_score")),
            F.expr("min(tick) < max(tick) AS mixed"),
        )
    )
    buckets = histogram.selectExpr(
        "*",
        f"{_TIED_PAIR_CREDIT} AS wins",
        f"if(mixed, {_TIED_PAIR_CREDIT}, 0) AS doubt",
    )
    totals = materialize(_merge_partial_auc(buckets, keys, "bucket", ["doubt"]))
    pair_count = f"double({_POSITIVES}) * {_NEGATIVES}"
    if totals.filter(f"doubt > {tolerance} * {pair_count}").isEmpty():
        auc_df = totals.withColumn("roc_auc", F.expr(f"try_divide(wins, {pair_count})"))
    else:
        auc_df = evaluate(scored, keys)
    return auc_df.selectExpr(
        *keys, f"{_POSITIVES} AS positives", f"{_NEGATIVES} AS negatives", "roc_auc"
    )


def build_classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, from one confusion matrix."""
    class_counts = confusion_df.selectExpr(
        f"stack(2, '0', true_negative, true_negative + false_negative, {_NEGATIVES}, "
        f"'1', true_positive, true_positive + false_positive, {_POSITIVES}) AS (label, correct, predicted, support)"
    ).filter("predicted + support > 0")
    metric_exprs = {
        "precision": "nvl(try_divide(correct, predicted), 0D)",
        "recall": "nvl(try_divide(correct, support), 0D)",
        "f1_score": "2 * correct / (predicted + support)",
    }
    summary_exprs = {
        "accuracy": ["sum(correct) / sum(support)"] * len(metric_exprs),
        "macro avg": [f"avg({expr})" for expr in metric_exprs.values()],
        "weighted avg": [
            f"sum({expr} * support) / sum(support)" for expr in metric_exprs.values()
        ],
    }
    stack_args = ", ".join(
        f"'{label}', {', '.join(exprs)}, sum(support)"
        for label, exprs in summary_exprs.items()
    )
    per_class = class_counts.selectExpr(
        "label",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
        "support",
    )
    return per_class.union(
        class_counts.selectExpr(f"stack({len(summary_exprs)}, {stack_args})")
    )


def sweep_cutoffs(
    scored: DataFrame, splits: Sequence[str], choose_on: str
) -> DataFrame:
    """Compute the confusion matrix and rates per split at every cut-off from 0 to 100 percent.

    ``chosen`` marks the lowest cut-off with the best F1 on the ``choose_on`` split. Input rows are
    aggregated once, by the highest cut-off they meet, so later steps process only 101 rows per split.
    """
    approx_percent = "int(risk_score * 100)"
    highest_cutoff = f"least({approx_percent} + int(risk_score >= ({approx_percent} + 1) / 100D) - int(risk_score < {approx_percent} / 100D), 99)"
    all_cutoffs = create_local_df(
        scored.sparkSession,
        [(split, percent, None) for split in splits for percent in range(101)],
        "split string, cutoff_percent int, target int",
    )
    bucketed = scored.filter(F.col("split").isin(*splits)).selectExpr(
        "split", f"{highest_cutoff} AS cutoff_percent", "target"
    )
    histogram = (
        bucketed.unionByName(all_cutoffs)
        .groupBy("split", "cutoff_percent")
        .agg(
            F.expr("count_if(target = 0) AS negatives"),
            F.expr("count_if(target = 1) AS positives"),
        )
    )
    below_window = over(["split"], "cutoff_percent", BEFORE_CURRENT_ROW)
    at_or_above_window = over(
        ["split"], "cutoff_percent", "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    )
    confusion_df = histogram.selectExpr(
        "split",
        "cutoff_percent",
        f"nvl(sum(negatives) {below_window}, 0) AS true_negative",
        f"sum(negatives) {at_or_above_window} AS false_positive",
        f"nvl(sum(positives) {below_window}, 0) AS false_negative",
        f"sum(positives) {at_or_above_window} AS true_positive",
    )
    metrics_df = materialize(
        confusion_df.selectExpr(
            "*", *rate_exprs("precision", "recall", "f1_score", "false_alarm_rate")
        )
    )
    best_row = (
        metrics_df.filter(F.col("split") == choose_on)
        .orderBy(F.desc("f1_score"), "cutoff_percent")
        .first()
    )
    return metrics_df.withColumn(
        "chosen", F.col("cutoff_percent") == best_row.cutoff_percent
    )


def compute_band_reliability(
    scored: DataFrame, threshold: float | None, bands: RiskBands = RiskBands()
) -> DataFrame:
    """Compute the observed hazard rate per split and risk band.

    ``already_hazardous`` bins are grouped separately, since a persistence baseline also predicts their hazards.
    """
    grouped = scored.groupBy(
        "split",
        F.expr(
            f"{meets_threshold('level_signal', double(threshold))} IS TRUE AS already_hazardous"
        ),
        F.expr(f"{risk_level('risk_score', bands)} AS risk_level"),
    )
    agg_exprs = (
        "count(*) AS bins",
        "count(DISTINCT station_id) AS stations",
        "sum(target) AS hazards",
        "sum(target) / count(*) AS hazard_rate",
        "avg(risk_score) AS mean_score",
    )
    return grouped.agg(*map(F.expr, agg_exprs))


def compare_with_persistence(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Compare the model's alarms with a persistence (no-change) baseline for each split."""
    stack_args = f"'model', {decision_label('risk_score')}, 'no_change', {hazard_label('level_signal', double(threshold))}"
    forecasts = scored.selectExpr(
        "split", "target", f"stack(2, {stack_args}) AS (forecast, alarm)"
    )
    counts = forecasts.groupBy("split", "forecast").agg(
        *confusion_count_exprs("target", "alarm")
    )
    return counts.selectExpr("*", *rate_exprs("precision", "recall", "f1_score"))


def _merge_partial_auc(
    buckets: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge score buckets, summing each one's ``wins`` plus its positives times the negatives in lower buckets."""
    cumulative_df = buckets.selectExpr(
        "*",
        f"nvl(sum({_NEGATIVES}) {over(keys, order_by, BEFORE_CURRENT_ROW)}, 0) AS below",
    )
    return cumulative_df.groupBy(*keys).agg(
        F.expr(f"sum(wins + double({_POSITIVES}) * below) AS wins"),
        *(F.expr(f"sum({name}) AS {name}") for name in (*CONFUSION_CELLS, *sum_cols)),
    )
