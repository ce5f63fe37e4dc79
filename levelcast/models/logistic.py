"""Logistic regression on unscaled features, fitted by Newton's method over Spark passes.

The level features are collinear, so MLlib's quasi-Newton solver needs 70 passes or more.
With 20 coefficients the exact Hessian is cheap: each task computes a partial sum, Spark aggregates
them, and the fit converges in a few passes. Several fits can share the same passes.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.columns import FEATURES
from levelcast.functions.risk import logistic
from levelcast.functions.sql import double
from levelcast.models import newton
from levelcast.operators.skew import lookup_join
from levelcast.settings import LogisticSettings

# Approximate sample size for the warm start. The final fit still uses all rows.
WARM_UP_ROWS = 30_000

# Sampling rates take about 250 bytes per problem, so this caps the broadcast at 50 MB.
_MAX_BROADCAST_RATES = 200_000

# Trial coefficients, and the whitening matrix that keeps the Hessian well conditioned at that point.
Trial = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LogisticModel:
    name: ClassVar[str] = "logistic_regression"

    weights: Sequence[float]
    intercept: float

    def probability(self, inputs: Sequence[str]) -> Column:
        return F.expr(
            logistic(
                [double(weight) for weight in self.weights],
                double(self.intercept),
                inputs,
            )
        )

    def to_document(self) -> dict[str, Any]:
        return {"weights": list(self.weights), "intercept": self.intercept}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "LogisticModel":
        return cls(document["weights"], document["intercept"])


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model, its objective value, and the number of passes over the data."""

    model: LogisticModel
    objective: float
    passes: int


def fit_logistic(
    df: DataFrame,
    problems: Mapping[int, LogisticSettings],
    warm_up_rows: int = WARM_UP_ROWS,
) -> dict[int, LogisticFit]:
    """Fit a small number of ``problems``, keyed by ID, in shared passes.

    ``df`` holds a ``problem`` ID, a 0/1 ``target`` and the features, without nulls. Each problem
    needs rows of both classes. If there is no ``problem`` column, every problem uses all rows,
    and each pass scans them only once.
    """
    train_df = (
        df
        if "problem" in df.columns
        else df.withColumn("problem", F.explode(F.lit(list(problems))))
    )
    train_df = train_df.filter(F.col("problem").isin(*problems)).select(
        "problem", "target", *FEATURES
    )
    starts = _warm_start_points(train_df, problems, warm_up_rows)
    searches = {
        n: newton.NewtonSearch(*starts[n], config.c, config.max_iterations)
        for n, config in problems.items()
    }
    passes = Counter()
    while trials := {
        n: (search.trial, search.whitening)
        for n, search in searches.items()
        if not search.done
    }:
        for problem_id, terms in _loss_terms(df, trials).items():
            searches[problem_id].advance(terms)
            passes[problem_id] += 1
    return {
        n: LogisticFit(
            LogisticModel(search.best[:-1].tolist(), float(search.best[-1])),
            search.objective,
            passes[n],
        )
        for n, search in searches.items()
    }


def _warm_start_points(
    df: DataFrame, problems: Mapping[int, LogisticSettings], warm_up_rows: int
) -> dict[int, Trial]:
    """Fit each problem on a bounded sample to get a warm start, which saves most of the full passes."""
    settings = {
        problem_id: (config.c, config.max_iterations)
        for problem_id, config in problems.items()
    }

    def fit_sample(sample: pa.Table) -> pa.Table:
        c, max_iterations = settings[sample["problem"][0].as_py()]
        row_weights = c / sample["chance"].to_numpy()
        start, _, whitening = newton.fit_in_memory(
            *newton.build_design_matrix(sample, FEATURES), row_weights, max_iterations
        )
        return pa.table(
            {
                "problem": sample["problem"][:1],
                "start": [start],
                "whitening": [whitening.tolist()],
            }
        )

    schema = "problem int, start array<double>, whitening array<array<double>>"
    sample_df = importance_sample(df, "problem", len(problems), warm_up_rows)
    starts_df = sample_df.groupBy("problem").applyInArrow(fit_sample, schema)
    return {
        problem_id: (np.array(start), np.array(whitening))
        for problem_id, start, whitening in starts_df.collect()
    }


def importance_sample(
    df: DataFrame, key: str, num_problems: int, sample_size: int = WARM_UP_ROWS
) -> DataFrame:
    """Sample up to about ``sample_size`` rows per ``key``, with each row's inclusion probability in ``chance``.

    Half the sample is split evenly between the two classes, and half is weighted by a row's share of the
    squared features. The rare outliers that determine the minimum are therefore always included.
    """
    quotas = {
        **dict.fromkeys(("double(target)", "(1D - target)"), sample_size / 4),
        **dict.fromkeys(
            (f"double({name}) * {name}" for name in FEATURES),
            sample_size / 2 / len(FEATURES),
        ),
    }
    rates = {expr: f"rate_{position}" for position, expr in enumerate(quotas)}
    rates_df = df.groupBy(key).agg(
        *(
            F.expr(
                f"nvl(try_divide({double(quotas[expr])}, sum({expr})), 0D) AS {rate}"
            )
            for expr, rate in rates.items()
        )
    )
    probability_expr = f"least({' + '.join(f'{expr} * {rate}' for expr, rate in rates.items())}, 1D) AS chance"
    joined_df = lookup_join(df, rates_df, [key], num_problems, _MAX_BROADCAST_RATES)
    return joined_df.selectExpr(*df.columns, probability_expr).filter(
        "rand(0) < chance"
    )


def _loss_terms(df: DataFrame, trials: Mapping[int, Trial]) -> dict[int, np.ndarray]:
    """Compute the loss, gradient and Hessian of each problem at its trial coefficients in one pass."""
    shared_rows = "problem" not in df.columns

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            cells = (
                batch["cells"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, len(FEATURES) + 3)
            )
            problem_ids = cells[:, 0].astype(int)
            for problem_id in (
                trials if shared_rows else np.unique(problem_ids).tolist()
            ):
                cols = (
                    cells.T
                    if shared_rows
                    else cells.compress(problem_ids == problem_id, axis=0).T
                )
                sums[problem_id] = sums.get(problem_id, 0) + newton.loss_terms(
                    cols[2:], cols[1], *trials[problem_id]
                )
        for problem_id, terms in sums.items():
            yield pa.record_batch(
                {
                    "number": [problem_id] * len(terms),
                    "term": range(len(terms)),
                    "value": terms,
                }
            )

    active_df = (
        df.withColumn("problem", F.lit(0))
        if shared_rows
        else df.filter(F.col("problem").isin(*trials))
    )
    # Spark transfers one array column to Python several times faster than the same values in separate columns.
    packed_df = active_df.select(
        F.array("problem", "target", *FEATURES, F.lit(1.0)).alias("cells")
    )
    partial_df = packed_df.mapInArrow(
        sum_partition, "number bigint, term bigint, value double"
    )
    totals = sorted(partial_df.groupBy("number", "term").sum("value").collect())
    return {
        problem_id: np.array([term[-1] for term in terms])
        for problem_id, terms in groupby(totals, itemgetter(0))
    }
