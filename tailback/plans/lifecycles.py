"""Track record lifecycles across repeated observations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.functions.numbers import floor_div, null_if_negative
from tailback.functions.times import MINUTE, micros, micros_between
from tailback.operators.latest import last_values, aggregate_per_record
from tailback.operators.ordered import (
    SlicedWindow,
    lead_value,
    preceding_max,
    partition_max,
    partition_sum,
    lag_value,
    row_number,
    running_sum,
)
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import materialize, unique_path

READINGS = ("severity", "speed_kmh", "length_m", "delay_s")


def _observations_with_window(
    history: DataFrame, *columns: str
) -> tuple[DataFrame, SlicedWindow]:
    """Return deduplicated observations and a window partitioned by id and ordered by time."""
    df = history.filter(F.col("id").isNotNull()).select(
        "id", "observed_at", "obs_no", *columns
    )
    window = SlicedWindow(df, ["id"], ["observed_at", "obs_no"])
    return window.distinct(df), window


def collapse_versions(history: DataFrame) -> DataFrame:
    """Collapse a jam's consecutive observations with identical readings into one version row."""
    observations, window = _observations_with_window(history, *READINGS)
    readings = F.struct(*READINGS)
    version_starts = window.apply(
        observations,
        before=lag_value(readings),
        place=row_number(),
        total=partition_sum(F.lit(1)),
    ).filter(~readings.eqNullSafe(F.col("before")))
    versions = window.apply(
        version_starts,
        version_no=row_number(),
        next=lead_value(F.struct("observed_at", "place")),
    )
    return versions.selectExpr(
        "id",
        "CAST(version_no AS int) AS version_no",
        *READINGS,
        "observed_at AS valid_from",
        "next.observed_at AS valid_to",
        "coalesce(next.place, total + 1) - place AS observations",
    )


def jam_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table of jam versions and their validity intervals."""
    out_dir = out_dir or unique_path(spark, "jam_versions")
    versions = collapse_versions(JAM_HISTORY.read(spark, data_dir))
    table = KeyedTable(
        spark, f"{out_dir}/versions", versions.schema.toDDL(), ["id", "version_no"]
    )
    table.replace(versions)
    return table.read()


def summarize_lifecycles(history: DataFrame) -> DataFrame:
    """Compute each jam's time span, peak delay, time-weighted mean delay and stale row count."""
    observations, window = _observations_with_window(
        history, "delay_s", "update_millis"
    )
    delay = null_if_negative("delay_s")
    duration = F.when(delay.isNotNull(), micros_between("observed_at", "next_at"))
    return (
        window.apply(
            observations,
            next_at=lead_value("observed_at"),
            newest_revision=preceding_max("update_millis"),
            peak=partition_max(delay),
        )
        .groupBy("id")
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            F.count("*").alias("observations"),
            F.max("peak").alias("peak_delay_s"),
            F.min(F.when(delay == F.col("peak"), F.col("observed_at"))).alias(
                "peak_at"
            ),
            F.try_divide(F.sum(delay.cast("double") * duration), F.sum(duration)).alias(
                "mean_delay_s"
            ),
            F.count_if(F.col("update_millis") < F.col("newest_revision")).alias(
                "stale_rows"
            ),
        )
    )


def jam_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each jam from its first observation to its last.

    Each delay is weighted by the time until the next observation. A row is stale if an earlier
    observation already had a newer revision.
    """
    return summarize_lifecycles(JAM_HISTORY.read(spark, data_dir))


def clearance_curve(
    history: DataFrame, censoring_window: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each incident type, by duration in minutes.

    The window functions run over one row per type and minute, regardless of the incident count.
    """
    end_of_data = history.agg(F.max("observed_at")).scalar()
    durations = (
        aggregate_per_record(history, *last_values("incident_type"))
        .select(
            "incident_type",
            floor_div(micros_between("first_seen", "last_seen"), micros(MINUTE)).alias(
                "minutes"
            ),
            (micros_between("last_seen", end_of_data) > micros(censoring_window)).alias(
                "ended"
            ),
        )
        .groupBy("incident_type", F.col("minutes").alias("lasted_minutes"))
        .agg(F.count("*").alias("incidents"), F.count_if("ended").alias("cleared"))
    )
    type_window = Window.partitionBy("incident_type")
    survival_rate = 1 - F.col("cleared") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("incidents").over(type_window.orderBy(F.desc("lasted_minutes"))),
        )
        .filter(F.col("cleared") > 0)
        .select("incident_type", "lasted_minutes", "at_risk", "cleared")
        .withColumn(
            "share_left",
            F.product(survival_rate).over(type_window.orderBy("lasted_minutes")),
        )
    )


def incident_clearance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to clearance by type, right-censoring incidents active when the data ends."""
    return clearance_curve(INCIDENT_HISTORY.read(spark, data_dir))


def peak_concurrency(history: DataFrame) -> DataFrame:
    """Find when each city first reached its peak number of active jams, using a sweep line."""
    jams = aggregate_per_record(
        history,
        *last_values("city"),
        F.coalesce(F.max("length_m"), F.lit(0)).alias("length_m"),
    )
    # A jam is still active at its last observation, so its end event is one microsecond later.
    events = jams.filter(F.col("city").isNotNull()).selectExpr(
        "city",
        "stack(2, unix_micros(first_seen), 1, length_m, unix_micros(last_seen) + 1, -1, -length_m) "
        "AS (at, step, length_m)",
    )
    deltas = materialize(
        events.groupBy("city", "at").agg(
            F.count_if(F.col("step") > 0).alias("started"),
            F.sum("step").alias("step"),
            F.sum("length_m").alias("length_m"),
        )
    )
    peak = F.max_by(F.struct("live", "at", "live_m"), F.struct("live", -F.col("at")))
    return (
        SlicedWindow(deltas, ["city"], ["at"])
        .apply(deltas, live=running_sum("step"), live_m=running_sum("length_m"))
        .groupBy("city")
        .agg(F.sum("started").alias("jams"), peak.alias("worst"))
        .selectExpr(
            "city",
            "jams",
            "worst.live AS peak_jams",
            "timestamp_micros(worst.at) AS peak_at",
            "worst.live_m AS peak_length_m",
        )
    )


def peak_concurrent_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak number of concurrent jams and their total length."""
    return peak_concurrency(JAM_HISTORY.read(spark, data_dir))
