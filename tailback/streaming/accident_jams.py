"""Join the incident and jam streams to find accidents followed by jams on the same street.

A plain stream-stream join would skew a busy street into one task and pair every accident
observation on it with every jam observation. Instead, observations are partitioned by day, and
each batch recomputes only the accidents it can affect, reading only the relevant days.

An accident's match periods become markers on its street's jam timeline, and their metrics are
derived from running totals. Row-level joins are only needed where a jam could be double-counted:
for accidents with multiple periods, or after a long gap in a jam. These cases use block joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import all_not_null
from tailback.functions.numbers import floor_div
from tailback.functions.times import (
    DAY,
    MINUTE,
    micros,
    micros_between,
    shift_timestamp,
    slot_number,
)
from tailback.operators.intervals import with_session_start
from tailback.operators.joins import (
    block_join,
    lookup_join,
    union_by_name,
    filter_to_key_range,
)
from tailback.operators.ordered import (
    SlicedWindow,
    lead_value,
    last_non_null,
    preceding_max,
    lag_value,
    running_sum,
)
from tailback.records import ACCIDENT, STREET_KEYS
from tailback.sinks.daily_log import DailyLog
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.streaming.runner import StatefulView, write_concurrently
from tailback.streaming.state import KeyedState
from tailback.workspace import materialize, unique_path, release

# A jam matches an accident if it is observed within this window after any accident observation.
# Observations are bucketed by street and by time slots of the same length.
MATCH_WINDOW = 10 * MINUTE

_BUCKET_KEYS = [*STREET_KEYS, "slot"]
_PERIOD_KEYS = [*STREET_KEYS, "opens", "closes"]
_RECORD_STREET_KEYS = ["id", *STREET_KEYS]
_OBSERVATION_SCHEMA = (
    "id string, city string, street string, slot bigint, observed_at timestamp"
)


def union_accidents_and_jams(incidents: DataFrame, jams: DataFrame) -> DataFrame:
    """Union accident and jam observations into one stream with an ``is_jam`` flag."""
    accidents = incidents.filter(F.col("incident_type") == ACCIDENT)
    return union_by_name(
        [
            accidents.select(
                *_RECORD_STREET_KEYS, "observed_at", F.lit(False).alias("is_jam")
            ),
            jams.select(
                *_RECORD_STREET_KEYS,
                "observed_at",
                F.lit(True).alias("is_jam"),
                "severity",
            ),
        ]
    )


def _explode_slots(periods: DataFrame) -> DataFrame:
    slots = F.sequence(
        slot_number("opens", MATCH_WINDOW), slot_number("closes", MATCH_WINDOW)
    )
    return periods.withColumn("slot", F.explode(slots))


def _day_from_slot() -> Column:
    return floor_div(F.col("slot"), DAY // MATCH_WINDOW).alias("day")


def _is_long_gap(start: str, end: str) -> Column:
    """Return whether a gap could contain an entire period. True if either bound is null."""
    return F.coalesce(micros_between(start, end) > micros(MATCH_WINDOW), F.lit(True))


def _read_buckets(log: DailyLog, buckets: DataFrame) -> DataFrame:
    observations = filter_to_key_range(
        log.read(buckets.select(_day_from_slot())), buckets, "slot"
    )
    return lookup_join(
        observations,
        buckets.select(*_BUCKET_KEYS).distinct(),
        _BUCKET_KEYS,
        "left_semi",
    )


def _affected_periods(accident_log: DailyLog, batch_df: DataFrame) -> DataFrame:
    """Return the disjoint match periods of each accident that the batch can affect."""
    # A jam observation can match accident observations in its own slot and the previous one.
    buckets = batch_df.selectExpr(
        *STREET_KEYS, "explode(array(slot - 1, slot)) AS slot"
    )
    ids = materialize(
        _read_buckets(accident_log, buckets).selectExpr("id", "home AS day").distinct()
    )
    candidates = accident_log.read(ids).select(*_RECORD_STREET_KEYS, "observed_at")
    window = SlicedWindow(candidates, _RECORD_STREET_KEYS, ["observed_at"])
    observations = window.distinct(candidates.join(ids, "id", "left_semi"))
    periods = materialize(
        with_session_start(observations, window, "observed_at", MATCH_WINDOW)
        .groupBy(*_RECORD_STREET_KEYS, F.col("spell_start").alias("opens"))
        .agg(shift_timestamp(F.max("observed_at"), MATCH_WINDOW).alias("closes"))
        .withColumnRenamed("id", "incident_id")
    )
    release(ids)
    return periods


def _with_adjacent_times(jams: DataFrame) -> DataFrame:
    """Deduplicate jam observations and add each jam's previous and next observation times."""
    window = SlicedWindow(jams, _RECORD_STREET_KEYS, ["observed_at", "severity"])
    adjacent_times = {
        "previous_at": lag_value("observed_at"),
        "next_at": lead_value("observed_at"),
    }
    return window.apply(window.distinct(jams), **adjacent_times)


def _build_timeline(periods: DataFrame, jams: DataFrame) -> DataFrame:
    """Build a per-street timeline of jam events, with one marker for each slot of each period.

    A period is at least one slot long, so it covers the end of its first slot and the start of
    each later one. Its first marker sorts before the jams it covers; the others sort after theirs.
    """
    events = jams.groupBy(*_BUCKET_KEYS, "observed_at").agg(
        F.count_if(_is_long_gap("previous_at", "observed_at")).alias("starting"),
        F.count_if(_is_long_gap("observed_at", "next_at")).alias("ending"),
        F.max("severity").alias("severity"),
    )
    is_first_slot = F.col("slot") == slot_number("opens", MATCH_WINDOW)
    end_micros = F.least(
        F.unix_micros("closes"), (F.col("slot") + 1) * micros(MATCH_WINDOW) - 1
    )
    sort_keys = {
        "time": F.when(is_first_slot, F.unix_micros("opens")).otherwise(end_micros),
        "turn": F.when(is_first_slot, -1).otherwise(1),
    }
    events = events.withColumns(
        {"time": F.unix_micros("observed_at"), "turn": F.lit(0)}
    )
    return union_by_name([events, _explode_slots(periods).withColumns(sort_keys)])


def _aggregate_timeline(timeline: DataFrame) -> DataFrame:
    """Compute each period's overlapping jam session count, first jam time and maximum severity.

    A session, counted in ``spells``, is a sequence of one jam's observations with no long gap.
    """
    sort_keys = ["time", "turn", "opens", "closes"]
    slot = F.col("slot")
    forward = SlicedWindow(timeline, STREET_KEYS, sort_keys).apply(
        timeline,
        started=running_sum("starting"),
        ended=running_sum("ending"),
        worst=preceding_max(F.struct(slot.alias("nearness"), slot, "severity")),
    )
    backward = SlicedWindow(timeline, STREET_KEYS, sort_keys, descending=True).apply(
        timeline.filter("turn <= 0"),
        next_jam_at=last_non_null("observed_at"),
        worst=preceding_max(F.struct((-slot).alias("nearness"), slot, "severity")),
    )
    markers = [
        forward.filter("turn != 0").selectExpr(
            *_PERIOD_KEYS,
            "slot",
            "IF(turn > 0, worst, NULL) AS worst",
            "turn",
            "started",
            "ended",
        ),
        backward.filter("turn < 0").select(
            *_PERIOD_KEYS, "slot", "worst", "next_jam_at"
        ),
    ]
    return (
        union_by_name(markers)
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.expr(
                "max(started) - coalesce(max(IF(turn < 0, ended, NULL)), 0) AS spells"
            ),
            F.min("next_jam_at").alias("first_jam_at"),
            F.expr("max(IF(worst.slot = slot, worst.severity, NULL)) AS max_severity"),
        )
        .filter("spells > 0")
    )


def _count_jam_recurrences(periods: DataFrame, jams: DataFrame) -> DataFrame:
    """Count how often a jam starts a new session after a long gap within each period."""
    gaps = jams.filter(all_not_null("next_at") & _is_long_gap("observed_at", "next_at"))
    gaps = gaps.groupBy(*_BUCKET_KEYS, "observed_at", "next_at").count()
    return (
        block_join(
            _explode_slots(periods.filter(_is_long_gap("opens", "closes"))),
            gaps,
            _BUCKET_KEYS,
        )
        .filter("opens <= observed_at AND next_at <= closes")
        .groupBy(*_PERIOD_KEYS)
        .agg(F.sum("count").alias("returns"))
    )


def _match_periods(periods: DataFrame, jams: DataFrame) -> DataFrame:
    """Return periods that have jams, with the jam count, first jam time and maximum severity."""
    unique_periods = periods.select(*_PERIOD_KEYS).distinct()
    timeline = materialize(_build_timeline(unique_periods, jams))
    metrics = _aggregate_timeline(timeline).join(
        _count_jam_recurrences(unique_periods, jams), _PERIOD_KEYS, "left"
    )
    metrics = metrics.withColumn("jams", F.expr("spells - coalesce(`returns`, 0)"))
    matched_df = materialize(lookup_join(periods, metrics, _PERIOD_KEYS, "inner"))
    release(timeline)
    return matched_df


def _aggregate_per_accident(matched_df: DataFrame, jams: DataFrame) -> DataFrame:
    """Aggregate periods by accident. Only multi-period accidents need jams deduplicated by id."""
    summaries = matched_df.groupBy("incident_id").agg(
        F.when(F.count("*") == 1, F.sum("jams")).alias("jams"),
        F.min("first_jam_at").alias("first_jam_at"),
        F.max("max_severity").alias("max_severity"),
    )
    multi_period_df = matched_df.join(
        summaries.filter("jams IS NULL"), "incident_id", "left_semi"
    )
    periods = _explode_slots(multi_period_df.select("incident_id", *_PERIOD_KEYS))
    distinct_counts = (
        block_join(
            periods,
            jams.select(*_BUCKET_KEYS, "id", "observed_at", "previous_at"),
            _BUCKET_KEYS,
        )
        .filter("observed_at BETWEEN opens AND closes")
        .filter("previous_at IS NULL OR previous_at < opens")
        .groupBy("incident_id")
        .agg(F.count_distinct("id").alias("recount"))
    )
    joined_df = summaries.join(distinct_counts, "incident_id", "left")
    return joined_df.withColumn("jams", F.coalesce("jams", "recount"))


class AccidentJams(StatefulView):
    """Per-accident summary of jams seen on its street shortly after any of its observations.

    Consumes ``union_accidents_and_jams``. Late rows are never dropped, and either stream may lag.
    An accident's state is ``home``, a single day partition that holds all of its observations.
    Each observation is also stored in the partition for its own day.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.state = KeyedState(
            spark, f"{path}/homes", "id string, home bigint", order="home"
        )
        self._accidents = DailyLog(
            spark, f"{path}/accidents", f"{_OBSERVATION_SCHEMA}, home bigint"
        )
        self._jams = DailyLog(
            spark, f"{path}/jams", f"{_OBSERVATION_SCHEMA}, severity bigint"
        )
        schema = "incident_id string, jams bigint, first_jam_at timestamp, max_severity bigint"
        self._summaries = KeyedTable(
            spark, f"{path}/summaries", schema, key=["incident_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        slot = slot_number("observed_at", MATCH_WINDOW)
        return stream.filter(all_not_null(*_RECORD_STREET_KEYS)).withColumn(
            "slot", slot
        )

    def tracked(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null(*_RECORD_STREET_KEYS) & ~F.col("is_jam"))

    def update(self, batch_df: DataFrame, state_df: DataFrame, batch_id: str) -> None:
        self._file_sightings(batch_df, state_df, batch_id)
        periods = _affected_periods(self._accidents, batch_df)
        jams = materialize(
            _with_adjacent_times(_read_buckets(self._jams, _explode_slots(periods)))
        )
        matched_df = _match_periods(periods, jams)
        self._summaries.write(_aggregate_per_accident(matched_df, jams), batch_id)
        release(periods, jams, matched_df)

    def read(self) -> DataFrame:
        return self._summaries.read()

    def _file_sightings(
        self, batch_df: DataFrame, state_df: DataFrame, batch_id: str
    ) -> None:
        accidents = batch_df.filter("NOT is_jam")
        jams = batch_df.filter("is_jam").select("*", _day_from_slot())
        new_state_df = (
            accidents.groupBy("id")
            .agg(F.min(_day_from_slot()).alias("home"))
            .join(state_df, "id", "anti")
        )
        days = F.explode(F.array_distinct(F.array(_day_from_slot(), "home")))
        accidents_by_day = lookup_join(
            accidents, union_by_name([state_df, new_state_df]), ["id"]
        ).withColumn("day", days)
        write_concurrently(
            {
                self.state: new_state_df,
                self._accidents: accidents_by_day,
                self._jams: jams,
            },
            batch_id,
        )


def stream_accident_jams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return accidents followed by a jam on the same street within ten minutes."""
    view = AccidentJams(spark, out_dir or unique_path(spark, "stream_accident_jams"))
    incidents = INCIDENT_HISTORY.stream(spark, data_dir)
    jams = JAM_HISTORY.stream(spark, data_dir)
    return view.follow(union_accidents_and_jams(incidents, jams)).read()
