"""Streaming aggregations over time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.feed.messages import with_document
from tailback.functions.numbers import null_if_negative
from tailback.functions.times import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    micros,
    slot_number,
    slot_start,
)
from tailback.operators.joins import union_by_name
from tailback.plans.dashboard import count_by_publication
from tailback.records import SEVERE_THRESHOLD, TOPICS
from tailback.sinks.append_log import AppendLog
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.replay import replay
from tailback.sources.tables import JAM_HISTORY, MESSAGES
from tailback.streaming.runner import LiveView
from tailback.streaming.state import deduplicate_stream
from tailback.workspace import cached, unique_path


class MessageHistogram(LiveView):
    """Message counts per topic and publication hour.

    There is no watermark because long-lived records keep arriving with their original publication
    time. The state is one counter per topic and hour.
    """

    mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = "topic string, hour_start timestamp, messages bigint"
        self._counts = KeyedTable(
            spark, f"{path}/counts", schema, key=["topic", "hour_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = with_document(
            stream_df.filter(F.col("topic").isin(*TOPICS)), "timestamp bigint"
        )
        pub_times_df = messages_df.select(
            "topic", F.col("document.timestamp").alias("pub_millis")
        )
        return count_by_publication(pub_times_df, ["topic"]).toDF(
            "topic", "hour_start", "messages"
        )

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        self._counts.write(batch_df, batch_name)

    def read(self) -> DataFrame:
        return self._counts.read()


def stream_time_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of incident and jam messages by publication time."""
    view = MessageHistogram(
        spark, out_dir or unique_path(spark, "stream_time_histogram")
    )
    return view.follow(MESSAGES.stream(spark, data_dir)).read()


class ClosedHours(LiveView):
    """Observation counts per city and hour, appended once the hour's allowed lateness has passed.

    Micro-batches must be processed in arrival order, so a duplicate is either in the same batch as
    the original or at or below the ``obs_no`` high-water mark. The state is therefore just one
    counter per city and open hour. Late rows for a closed hour are dropped.
    """

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness: timedelta = 30 * MINUTE
    ):
        super().__init__(path)
        self._wait = allowed_lateness
        schema = "city string, hour_start timestamp, observations bigint"
        self._hours = AppendLog(spark, f"{path}/hours", schema)
        # The latest hour is always open, so its rows can store the stream's high-water marks.
        state_schema = "city string, hour bigint, observations bigint, passed bigint, now_micros bigint"
        self.open_hours = KeyedTable(
            spark, f"{path}/open", state_schema, key=["city", "hour"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("obs_no", "observed_at", "city")

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.open_hours.holds(batch_name):
            return
        state_df = self.open_hours.read()
        hour = slot_number("observed_at", HOUR)
        max_obs_no, max_event_micros = state_df.agg(
            F.max("passed"), F.max("now_micros")
        ).first()
        if max_obs_no is not None:
            batch_df = batch_df.filter(
                (F.col("obs_no") > max_obs_no)
                & (hour >= self._first_open_hour(max_event_micros))
            )
        incoming_df = batch_df.distinct().select(
            "city",
            hour.alias("hour"),
            F.lit(1).alias("observations"),
            F.col("obs_no").alias("passed"),
            F.unix_micros("observed_at").alias("now_micros"),
        )
        high_water_marks = [
            F.max(column).alias(column) for column in ("passed", "now_micros")
        ]
        total = F.sum("observations").alias("observations")
        hourly_df = (
            union_by_name([state_df, incoming_df])
            .groupBy("city", "hour")
            .agg(total, *high_water_marks)
        )
        with cached(hourly_df):
            max_obs_no, max_event_micros = hourly_df.agg(*high_water_marks).first()
            if max_event_micros is None:
                return
            is_open = F.col("hour") >= self._first_open_hour(max_event_micros)
            closed_df = hourly_df.filter(~is_open).withColumn(
                "hour_start", slot_start(F.col("hour"), HOUR)
            )
            self._hours.write(closed_df, batch_name)
            open_df = hourly_df.filter(is_open).withColumn(
                "passed", F.lit(max_obs_no).cast("bigint")
            )
            self.open_hours.replace(open_df, batch_name)

    def _first_open_hour(self, max_event_micros: int) -> int:
        return (max_event_micros - micros(self._wait)) // micros(HOUR)

    def read(self) -> DataFrame:
        return self._hours.read()


def stream_closed_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each city's hourly count of jam readings once, allowing 30 minutes for late rows."""
    out_dir = out_dir or unique_path(spark, "stream_closed_hours")
    view = ClosedHours(spark, out_dir)
    history_df = JAM_HISTORY.read(spark, data_dir).select(
        "obs_no", "observed_at", "city"
    )
    for stream_df in replay(history_df, "obs_no", f"{out_dir}/replay", min_pieces=2):
        view.follow(stream_df)
    return view.read()


class CityCongestion(LiveView):
    """Jam statistics per city over one-hour windows that slide every 15 minutes.

    Late rows are always accepted, so there is no watermark. The window aggregates and the
    ``obs_no`` values already seen are kept in Spark's state store, where each micro-batch accesses
    only its own keys.
    """

    mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = (
            "city string, window_start timestamp, observations bigint, severe_observations bigint, "
            "mean_speed_kmh double, max_delay_s bigint"
        )
        self._windows = KeyedTable(
            spark, f"{path}/windows", schema, key=["city", "window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quarter_hour = slot_number("observed_at", QUARTER_HOUR).alias("quarter")
        readings_df = stream_df.dropna(subset=["id", "city"]).select(
            "obs_no", "city", quarter_hour, "severity", "speed_kmh", "delay_s"
        )
        window_starts = F.array(
            *(
                slot_start(F.col("quarter") - offset, QUARTER_HOUR)
                for offset in range(4)
            )
        )
        return (
            deduplicate_stream(readings_df)
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*self._windows.key)
            .agg(
                F.count("*").alias("observations"),
                F.count_if(F.col("severity") >= SEVERE_THRESHOLD).alias(
                    "severe_observations"
                ),
                F.avg("speed_kmh").alias("mean_speed_kmh"),
                F.max(null_if_negative("delay_s")).alias("max_delay_s"),
            )
        )

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        self._windows.write(batch_df, batch_name)

    def read(self) -> DataFrame:
        return self._windows.read()


def stream_city_congestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each city's congestion over a one-hour window that slides every 15 minutes."""
    view = CityCongestion(
        spark, out_dir or unique_path(spark, "stream_city_congestion")
    )
    return view.follow(JAM_HISTORY.stream(spark, data_dir)).read()
