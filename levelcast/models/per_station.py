"""One logistic model per station, for networks whose stations differ too much to pool."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import FEATURES
from levelcast.models import newton
from levelcast.models.logistic import importance_sample
from levelcast.operators.resample import STATION_KEYS
from levelcast.operators.skew import lookup_join
from levelcast.settings import LogisticSettings
from levelcast.sources.scratch import materialize

# Maximum rows for an in-memory fit in one task: 80 MB, or nearly five years of five-minute bins.
TASK_ROWS = 500_000

# A search state takes about 10 kB and a block of rows about 1.6 MB, so each limit is roughly 100 MB.
_MAX_BROADCAST_SEARCHES = 10_000
_HOT_BLOCKS = 64

_FIT_FIELDS = "intercept double, weights array<double>, objective double"
_FIT_SCHEMA = f"station_id string, {_FIT_FIELDS}"
_SEARCH_SCHEMA = f"{_FIT_SCHEMA}, search string, done boolean"

STATION_MODELS_SCHEMA = f"station_id string, train_rows bigint, train_hazards bigint, fitted boolean, {_FIT_FIELDS}"


def fit_station_models(
    df: DataFrame,
    settings: LogisticSettings = LogisticSettings(),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit one model per station in ``df``, which holds ``target`` and the imputed features.

    A station with only one class is not ``fitted``. Stations with up to ``task_rows`` rows are each
    fitted within a single task, and larger ones with distributed passes.
    """
    counts_df = df.groupBy(*STATION_KEYS).agg(
        F.expr("count(*) AS train_rows"), F.expr("sum(target) AS train_hazards")
    )
    stations_df = materialize(
        counts_df.selectExpr("*", "train_hazards NOT IN (0, train_rows) AS fitted")
    )
    train_df = df.select(*STATION_KEYS, "target", *FEATURES)
    small_df = stations_df.filter(f"fitted AND train_rows <= {task_rows}").select(
        *STATION_KEYS
    )
    fits_df = _fit_in_tasks(lookup_join(train_df, small_df, STATION_KEYS), settings)
    large_df = stations_df.filter(f"fitted AND train_rows > {task_rows}").select(
        *STATION_KEYS
    )
    if count := large_df.count():
        fits_df = fits_df.union(
            _fit_distributed(
                lookup_join(train_df, large_df, STATION_KEYS, count), count, settings
            )
        )
    return stations_df.join(fits_df, list(STATION_KEYS), "left")


def _fit_in_tasks(df: DataFrame, settings: LogisticSettings) -> DataFrame:
    c = settings.c
    max_iterations = settings.max_iterations

    def fit_station(station: pa.Table) -> pa.Table:
        coefficients, objective, _ = newton.fit_in_memory(
            *newton.build_design_matrix(station, FEATURES), c, max_iterations
        )
        fit = {
            "intercept": [coefficients[-1]],
            "weights": [coefficients[:-1]],
            "objective": [objective],
        }
        return pa.table({"station_id": station["station_id"][:1], **fit})

    return df.groupBy(*STATION_KEYS).applyInArrow(fit_station, _FIT_SCHEMA)


def _fit_distributed(
    df: DataFrame, num_stations: int, settings: LogisticSettings
) -> DataFrame:
    """Fit any number of stations in shared passes, storing each station's Newton search state as a DataFrame row."""
    c = settings.c
    max_iterations = settings.max_iterations

    def to_state_row(station: pa.Table, search: newton.NewtonSearch) -> pa.Table:
        fit = {
            "intercept": [search.best[-1]],
            "weights": [search.best[:-1]],
            "objective": [search.objective],
        }
        state = {"search": [search.to_json()], "done": [bool(search.done)]}
        return pa.table({"station_id": station["station_id"][:1], **fit, **state})

    def init_search(sample: pa.Table) -> pa.Table:
        row_weights = c / sample["chance"].to_numpy()
        start, _, whitening = newton.fit_in_memory(
            *newton.build_design_matrix(sample, FEATURES), row_weights, max_iterations
        )
        return to_state_row(
            sample, newton.NewtonSearch(start, whitening, c, max_iterations)
        )

    def advance_search(station: pa.Table, terms: pa.Table) -> pa.Table:
        search = newton.NewtonSearch.from_json(station["search"][0].as_py())
        search.advance(terms.sort_by("term")["value"].to_numpy())
        return to_state_row(station, search)

    blocks_df = materialize(_as_blocks(df))
    sample_df = importance_sample(df, "station_id", num_stations)
    searches_df = materialize(
        sample_df.groupBy(*STATION_KEYS).applyInArrow(init_search, _SEARCH_SCHEMA)
    )
    finished_df = searches_df.filter("done")
    while count := (
        active_df := searches_df.filter("NOT done").select(*STATION_KEYS, "search")
    ).count():
        terms_df = _loss_terms(
            lookup_join(
                blocks_df,
                active_df,
                STATION_KEYS,
                count,
                _MAX_BROADCAST_SEARCHES,
                _HOT_BLOCKS,
            )
        )
        cogrouped = active_df.groupBy(*STATION_KEYS).cogroup(
            terms_df.groupBy(*STATION_KEYS)
        )
        searches_df = materialize(
            cogrouped.applyInArrow(advance_search, _SEARCH_SCHEMA)
        )
        finished_df = finished_df.union(searches_df.filter("done"))
    return finished_df.drop("search", "done")


def _as_blocks(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch into one row per station, so that a search state is joined to thousands of rows at once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for station_id in batch["station_id"].unique().to_pylist():
                matrix, targets = newton.build_design_matrix(
                    batch.filter(pc.equal(batch["station_id"], station_id)), FEATURES
                )
                buffers = {
                    "matrix": [matrix.tobytes()],
                    "targets": [targets.astype(np.int8).tobytes()],
                }
                yield pa.record_batch({"station_id": [station_id], **buffers})

    return df.sortWithinPartitions(*STATION_KEYS).mapInArrow(
        pack, "station_id string, matrix binary, targets binary"
    )


def _loss_terms(blocks_df: DataFrame) -> DataFrame:
    """Compute each station's loss, gradient and Hessian at its trial point in one pass, one ``value`` per ``term``."""

    def compute_block_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            search = newton.NewtonSearch.from_json(block["search"])
            targets = np.frombuffer(block["targets"], np.int8)
            matrix = np.frombuffer(block["matrix"]).reshape(-1, len(targets))
            terms = newton.loss_terms(matrix, targets, search.trial, search.whitening)
            yield pa.record_batch(
                {"station_id": [block["station_id"]], "terms": [terms]}
            )

    partial_df = blocks_df.mapInArrow(
        compute_block_terms, "station_id string, terms array<double>"
    )
    terms_df = partial_df.selectExpr(
        *STATION_KEYS, "posexplode(terms) AS (term, value)"
    )
    return terms_df.groupBy(*STATION_KEYS, "term").agg(F.sum("value").alias("value"))
