"""Tests for fitting multiple candidate models in shared passes over the same training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelcast.columns import FEATURES
from levelcast.models.logistic import fit_logistic
from levelcast.settings import LogisticSettings
from levelcast.sources.scratch import create_local_df


def test_logistic_fits_on_shared_rows_match_fits_on_replicated_rows(spark):
    rng = np.random.default_rng(0)
    rows = [
        (int(features[0] > rng.normal()), *features)
        for features in rng.normal(size=(300, len(FEATURES))).tolist()
    ]
    df = create_local_df(
        spark, rows, f"target int, {' double, '.join(FEATURES)} double"
    ).coalesce(1)
    problems = {3: LogisticSettings(c=0.01), 7: LogisticSettings(c=1.0)}
    shared_fits = fit_logistic(df, problems)
    for problem_id, fit in fit_logistic(
        df.withColumn("problem", F.explode(F.lit([3, 7]))), problems
    ).items():
        assert shared_fits[problem_id].model.weights == pytest.approx(fit.model.weights)
        assert shared_fits[problem_id].objective == pytest.approx(fit.objective)
