"""Streaming jobs that maintain five-minute time series from incoming files and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.columns import ALL_FLAGS, MEASURES, schema_ddl
from levelcast.functions.sql import finite_or_null
from levelcast.functions.time import MINUTES_PER_DAY, bin_index, bin_start
from levelcast.operators.resample import STATION_KEYS, bin_readings, fill_grid
from levelcast.operators.sensors import Fleet
from levelcast.operators.skew import lookup_join
from levelcast.plans.ingest import load_valid_files
from levelcast.settings import STEP_MINUTES
from levelcast.sources.history import distinct_values
from levelcast.sources.scratch import materialize
from levelcast.streaming.job import MergingJob, get_batch_tag

_STATION_TIME = ["station_id", "time"]

_BIN_TIME = f"{bin_start(bin_index('time', STEP_MINUTES), STEP_MINUTES)} AS time"

_DAY = bin_index("time", MINUTES_PER_DAY)


class StationFileBins(MergingJob):
    """Cleans station files streamed by ``watch_files`` and stores their non-empty bins.

    Each batch appends partial aggregates without reading earlier ones. Partials for the same bin are
    merged on read. Invalid files are logged and recorded in ``rejected`` without failing the query.
    """

    _TOTALS = tuple(f"{measure}_total" for measure in MEASURES)
    _COUNTS = ("readings", *(f"{measure}_count" for measure in MEASURES))

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_ddl = f"{schema_ddl(self._COUNTS, 'bigint')}, {schema_ddl(self._TOTALS, 'double')}, {schema_ddl(ALL_FLAGS, 'int')}"
        # One file can span years, so partitioning by day would create many small Parquet files.
        schema = f"station_id string, time timestamp, {metrics_ddl}"
        partition_expr = bin_index("time", 28 * MINUTES_PER_DAY)
        self.bins = self._history("bins", schema, partition_expr, compact_after=None)
        self.rejected = self._table(
            "rejected", "file_name string, missing_columns string"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        load_result = load_valid_files(materialize(batch_df))
        if load_result.rejected_files:
            self.rejected.append(load_result.rejected, get_batch_tag(batch_id))
            load_result.complain()
        partials_df = load_result.readings.selectExpr(
            "station_id",
            _BIN_TIME,
            "1 AS readings",
            *(f"int({measure} IS NOT NULL) AS {measure}_count" for measure in MEASURES),
            *(f"{measure} AS {measure}_total" for measure in MEASURES),
            *ALL_FLAGS,
        )
        self.bins.write(self._added_up(partials_df), batch_id)

    def result(self) -> DataFrame:
        mean_exprs = (
            f"try_divide({measure}_total, {measure}_count) AS {measure}"
            for measure in MEASURES
        )
        return self._added_up(self.bins.read()).selectExpr(
            *_STATION_TIME, "readings", *mean_exprs, *ALL_FLAGS
        )

    def _added_up(self, partials_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}") for name in (*self._COUNTS, *self._TOTALS)
        )
        flag_exprs = (F.expr(f"nvl(max({flag}), 0) AS {flag}") for flag in ALL_FLAGS)
        return partials_df.groupBy(_STATION_TIME).agg(*sum_exprs, *flag_exprs)


class SensorBins(MergingJob):
    """Bins the sensor reading stream and upserts the changed bins of level sensors that have a location.

    The bins are a streaming aggregation whose state is never evicted by default. If sensor clocks
    are reliable, set ``lateness`` (e.g. ``"2 days"``) to add a watermark that bounds the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fleet: Fleet,
        lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.fleet = fleet
        self.lateness = lateness
        metrics_ddl = "readings bigint, valid_readings bigint, level_signal double"
        schema = f"sensor_id bigint, time timestamp, location_id bigint, {metrics_ddl}"
        self.bins = self._history("bins", schema, _DAY, ["sensor_id", "time"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = (
            stream_df.withWatermark("time_stamp", self.lateness)
            if self.lateness
            else stream_df
        )
        window = F.window("time_stamp", f"{STEP_MINUTES} minutes")
        matched_df = readings_df.join(
            self.fleet.placed_sensors(), "sensor_id", "left_semi"
        )
        return matched_df.groupBy("sensor_id", window).agg(
            F.expr("count(*) AS readings"),
            F.expr(f"count({finite_or_null('raw_value')}) AS valid_readings"),
            F.expr(f"avg({finite_or_null('raw_value')}) AS level_signal"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("time", F.col("window.start"))
        self.bins.write(
            updates_df.join(self.fleet.placed_sensors(), "sensor_id", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self.bins.read()


class StationGrid(MergingJob):
    """Maintains a gap-filled level series per station, updating filled bins as readings arrive.

    Interpolation never crosses an observed bin, so a batch recomputes only the range from the last
    observed bin before its readings to the first one after them, regardless of history size. The
    ``calendars`` table indexes the daily partitions to scan for those boundary bins.
    """

    _SUMS = ("readings", "valid", "total")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "station_id string, time timestamp, readings bigint, valid bigint, total double, level double"
        self.grid = self._history("grid", schema, _DAY, _STATION_TIME)
        calendar_schema = (
            "station_id string, days array<bigint>, observed_days array<bigint>"
        )
        self.calendars = self._table("calendars", calendar_schema, STATION_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        level_expr = finite_or_null("level")
        return stream_df.filter("time IS NOT NULL").selectExpr(
            "station_id",
            _BIN_TIME,
            "1 AS readings",
            f"int({level_expr} IS NOT NULL) AS valid",
            f"{level_expr} AS total",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_ranges_df = materialize(self._spans(batch_df))
        combined_df = (
            self._within_reach(batch_ranges_df, batch_id)
            .select(batch_df.columns)
            .union(batch_df)
        )
        bins_df = bin_readings(
            combined_df,
            (),
            (),
            counts=[f"sum({name}) AS {name}" for name in self._SUMS],
        )
        filled_df = fill_grid(
            bins_df.withColumn("level", F.expr("try_divide(total, valid)")), ["level"]
        )
        self.grid.write(
            filled_df.withColumn("time", F.expr(bin_start("bin", STEP_MINUTES))),
            batch_id,
        )
        self.calendars.upsert(batch_ranges_df, get_batch_tag(batch_id))

    def result(self) -> DataFrame:
        return self.grid.read().selectExpr(
            *_STATION_TIME, "readings", "valid > 0 AS observed", "level"
        )

    def _spans(self, batch_df: DataFrame) -> DataFrame:
        """Return the first and last new bin and the updated calendar for each station in ``batch_df``."""
        batch_ranges_df = batch_df.groupBy("station_id").agg(
            F.expr("min(time) AS first_new"),
            F.expr("max(time) AS last_new"),
            F.expr(f"collect_set({_DAY}) AS new_days"),
            F.expr(f"collect_set(if(valid > 0, {_DAY}, NULL)) AS new_observed_days"),
        )
        merged_days = {
            name: F.expr(f"array_union(new_{name}, nvl({name}, array()))")
            for name in ("days", "observed_days")
        }
        return batch_ranges_df.join(
            self.calendars.read(), "station_id", "left"
        ).withColumns(merged_days)

    def _within_reach(self, batch_ranges_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored non-empty bins in the time ranges that the batch can affect."""
        day_bounds_df = batch_ranges_df.selectExpr(
            "days",
            "inline(array(struct("
            "array_max(filter(observed_days, day -> day < array_min(new_days))) AS since, "
            "array_min(filter(observed_days, day -> day > array_max(new_days))) AS until)))",
        )
        days = distinct_values(
            day_bounds_df,
            "explode(filter(days, day -> (day < since OR day > until) IS NOT TRUE))",
        )
        existing_df = self.grid.read(days, before=batch_id).filter("readings > 0")
        observed_df = lookup_join(
            existing_df.filter("valid > 0"), batch_ranges_df, STATION_KEYS
        )
        time_bounds_df = observed_df.groupBy("station_id").agg(
            F.expr("max(time) FILTER (WHERE time < first_new) AS earliest"),
            F.expr("min(time) FILTER (WHERE time > last_new) AS latest"),
        )
        affected_ranges_df = materialize(
            batch_ranges_df.join(time_bounds_df, "station_id", "left")
        )
        return lookup_join(existing_df, affected_ranges_df, STATION_KEYS).filter(
            "(time < earliest OR time > latest) IS NOT TRUE"
        )
