"""Track individual records in a stream: incident changes, jam alarms and cleared incidents.

Per-record state lives in Spark's state store. Each micro-batch receives the state of its own
records and is processed with sliced windows, so even a hot key that dominates a batch is spread
across many tasks, which a per-key state function could not do.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import differing_fields
from tailback.functions.times import MINUTE, micros, micros_between, slot_number
from tailback.operators.intervals import with_session_start
from tailback.operators.joins import union_by_name
from tailback.operators.latest import latest_by
from tailback.operators.ordered import (
    SlicedWindowFunction,
    SlicedWindow,
    preceding_max,
    partition_max,
    lag_value,
)
from tailback.records import INCIDENT, SEVERE_THRESHOLD, STREET_KEYS, flatten_coords
from tailback.sinks.append_log import AppendLog
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.replay import replay
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.streaming.runner import StatefulView, write_concurrently
from tailback.streaming.state import KeyedState, deduplicate_stream
from tailback.workspace import cached, unique_path

# The maximum severity at which a jam counts as eased.
EASED_THRESHOLD = 2


def evaluate_from_state(
    batch_df: DataFrame, state_df: DataFrame, **window_functions: SlicedWindowFunction
) -> DataFrame:
    """Evaluate window functions per id in arrival order, starting from its row in ``state_df``.

    Returns the state rows, flagged ``is_state``, and the deduplicated rows that arrived after them.
    """
    state_df = state_df.withColumn("is_state", F.lit(True))
    window = SlicedWindow(batch_df, ["id"], ["obs_no"])
    deduplicated_df = window.distinct(
        union_by_name([state_df, batch_df.withColumn("is_state", F.lit(False))])
    )
    state_obs_no = partition_max(F.when(F.col("is_state"), F.col("obs_no")))
    return window.apply(
        deduplicated_df, known_up_to=state_obs_no, **window_functions
    ).filter("is_state OR known_up_to IS NULL OR obs_no > known_up_to")


class IncidentChanges(StatefulView):
    """A change log of observations where an incident is new or differs from its last observation.

    Micro-batches must be processed in arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._changes = AppendLog(
            spark,
            f"{path}/changes",
            "obs_no bigint, id string, observed_at timestamp, change_type string, "
            "changed_fields string",
        )
        schema = f"id string, obs_no bigint, record struct<{INCIDENT.flat_schema}>"
        self.state = KeyedState(spark, f"{path}/last", schema, order="obs_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return flatten_coords(stream_df.dropna(subset="id")).select(
            "id",
            "obs_no",
            "observed_at",
            F.struct(*INCIDENT.flat_columns).alias("record"),
        )

    def update(self, batch_df: DataFrame, state_df: DataFrame, batch_name: str) -> None:
        is_new = F.col("before").isNull()
        changed_fields = differing_fields("before", "record", INCIDENT.flat_columns)
        changes_df = (
            evaluate_from_state(batch_df, state_df, before=lag_value("record"))
            .filter("NOT is_state AND NOT before <=> record")
            .withColumn("change_type", F.when(is_new, "new").otherwise("changed"))
            .withColumn("changed_fields", F.when(~is_new, changed_fields))
        )
        write_concurrently(
            {self._changes: changes_df, self.state: batch_df}, batch_name
        )

    def read(self) -> DataFrame:
        return self._changes.read()


def stream_incident_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter the polled stream down to new or changed incidents."""
    out_dir = out_dir or unique_path(spark, "stream_incident_changes")
    steps = replay(
        INCIDENT_HISTORY.read(spark, data_dir), "obs_no", f"{out_dir}/replay"
    )
    return IncidentChanges(spark, out_dir).follow_replay(steps).read()


class JamEscalations(StatefulView):
    """Alarms raised after two consecutive severe readings of a jam and lifted when it eases.

    A jam's readings are split into segments after each eased reading (the ``stretch`` column). A
    segment has at most one alarm, which reduces the state machine to a group-by. Micro-batches must
    be processed in arrival order.
    """

    COLUMNS = ("id", "obs_no", "observed_at", "severity", *STREET_KEYS)
    _ALARM = "raised_obs_no bigint, raised_at timestamp, city string, street string"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        alarm_schema = f"id string, {self._ALARM}, lifted_at timestamp"
        self._alarms = KeyedTable(
            spark, f"{path}/alarms", alarm_schema, key=["raised_obs_no"]
        )
        state_schema = f"id string, obs_no bigint, severity bigint, open_alarm struct<{self._ALARM}>"
        self.state = KeyedState(spark, f"{path}/last", state_schema, order="obs_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["id", "severity"]).select(*self.COLUMNS)

    def update(self, batch_df: DataFrame, state_df: DataFrame, batch_name: str) -> None:
        is_eased = F.col("severity") <= EASED_THRESHOLD
        is_still_severe = (F.col("severity") >= SEVERE_THRESHOLD) & (
            F.col("before") >= SEVERE_THRESHOLD
        )
        new_alarm = F.struct("obs_no", "observed_at", *STREET_KEYS).cast(
            f"struct<{self._ALARM}>"
        )
        alarm = F.when(F.col("is_state"), F.col("open_alarm")).when(
            is_still_severe, new_alarm
        )
        last_eased_obs_no = preceding_max(F.when(is_eased, F.col("obs_no")))
        segments_df = (
            evaluate_from_state(
                batch_df,
                state_df,
                before=lag_value("severity"),
                stretch=last_eased_obs_no,
            )
            .groupBy("id", "stretch")
            .agg(
                F.min(alarm).alias("alarm"),
                F.max(F.when(is_eased, F.col("observed_at"))).alias("lifted_at"),
                F.max_by("severity", "obs_no").alias("severity"),
                F.max("obs_no").alias("obs_no"),
            )
            .withColumn(
                "open_alarm", F.when(F.col("lifted_at").isNull(), F.col("alarm"))
            )
        )
        with cached(segments_df):
            alarms_df = segments_df.filter("alarm IS NOT NULL").select(
                "id", "alarm.*", "lifted_at"
            )
            write_concurrently(
                {self._alarms: alarms_df, self.state: segments_df}, batch_name
            )

    def read(self) -> DataFrame:
        return self._alarms.read()


def stream_jam_escalations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise one alarm when a jam stays severe and lift it when the jam eases, without flapping."""
    out_dir = out_dir or unique_path(spark, "stream_jam_escalations")
    view = JamEscalations(spark, out_dir)
    history_df = JAM_HISTORY.read(spark, data_dir).select(*view.COLUMNS)
    return view.follow_replay(replay(history_df, "obs_no", f"{out_dir}/replay")).read()


class ClearedIncidents(StatefulView):
    """Sessions of incident observations (``spells``) that have been closed by an inactivity gap.

    A late row can extend a session or merge two, so the state holds all of an incident's sessions.
    They are separated by the gap, so the time range bounds their number. In the output table, a
    session that is merged into an earlier one is soft-deleted by setting ``observations`` to zero.
    """

    _SPELL = "first_seen timestamp, last_seen timestamp, observations bigint, max_thumbs_up bigint"

    def __init__(
        self, spark: SparkSession, path: str, session_gap: timedelta = 15 * MINUTE
    ):
        super().__init__(path)
        self._silence = session_gap
        schema = f"id string, {self._SPELL}"
        self._spells = KeyedTable(
            spark, f"{path}/spells", schema, key=["id", "first_seen"]
        )
        self._clock = KeyedTable(
            spark, f"{path}/clock", "now timestamp", key=[], order=["now"]
        )
        state_schema = (
            f"id string, sightings bigint, spells array<struct<{self._SPELL}>>"
        )
        self.state = KeyedState(
            spark, f"{path}/incidents", state_schema, order="sightings"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select("obs_no", "observed_at", "id", "n_thumbs_up")
        )

    def tracked(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="id")

    def update(self, batch_df: DataFrame, state_df: DataFrame, batch_name: str) -> None:
        previous_df = state_df.select("id", F.inline("spells"))
        with cached(
            self._merge(previous_df, batch_df.dropna(subset="id"))
        ) as merged_df:
            tombstones_df = previous_df.select(
                "id", "first_seen", F.lit(0).alias("observations")
            )
            sessions_df = latest_by(
                union_by_name([merged_df, tombstones_df]),
                self._spells.key,
                ["observations"],
            )
            new_state_df = merged_df.groupBy("id").agg(
                F.sum("observations").alias("sightings"),
                F.collect_list(F.struct(*previous_df.drop("id").columns)).alias(
                    "spells"
                ),
            )
            write_concurrently(
                {self._spells: sessions_df, self.state: new_state_df}, batch_name
            )
        # Advance the event-time clock last, or a reader could see an open session as closed.
        self._clock.write(batch_df.selectExpr("max(observed_at) AS now"), batch_name)

    def read(self) -> DataFrame:
        idle_micros = micros_between("last_seen", self._clock.read().scalar())
        sessions_df = self._spells.read().filter("observations > 0")
        return sessions_df.filter(idle_micros > micros(self._silence))

    def _merge(self, sessions_df: DataFrame, observations_df: DataFrame) -> DataFrame:
        aggregations = [
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observations").alias("observations"),
            F.max("max_thumbs_up").alias("max_thumbs_up"),
        ]
        events_df = observations_df.selectExpr(
            "id",
            "observed_at AS first_seen",
            "observed_at AS last_seen",
            "1 AS observations",
            "n_thumbs_up AS max_thumbs_up",
        )
        # Observations in the same gap-sized time bucket always belong to the same session.
        time_bucket = slot_number("first_seen", self._silence).alias("slot")
        intervals_df = union_by_name(
            [sessions_df, events_df.groupBy("id", time_bucket).agg(*aggregations)]
        )
        window = SlicedWindow(events_df, ["id"], ["first_seen"])
        sessionized_df = with_session_start(
            intervals_df, window, "last_seen", self._silence
        )
        return sessionized_df.groupBy("id", "spell_start").agg(*aggregations)


def stream_cleared_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect cleared incidents from 15 minutes of inactivity, since the feed has no end event."""
    view = ClearedIncidents(
        spark, out_dir or unique_path(spark, "stream_cleared_incidents")
    )
    return view.follow(INCIDENT_HISTORY.stream(spark, data_dir)).read()
