"""Correlate incidents and jams with nearby events that shortly preceded them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import all_not_null
from tailback.functions.geo import (
    CELL_COLUMNS,
    grid_cell,
    has_valid_position,
    coordinates_in_range,
    neighbouring_cells,
)
from tailback.functions.numbers import WIDE_INTEGER, sum_or_zero
from tailback.functions.times import HOUR, MINUTE, millis
from tailback.operators.chains import find_roots
from tailback.operators.evaluation import repartition_by_row_count
from tailback.operators.joins import as_of_join, lookup_join, union_by_name
from tailback.operators.latest import current, current_with_coords, observations
from tailback.operators.nearest import SearchBounds, find_nearest_earlier
from tailback.operators.ordered import (
    SlicedWindow,
    lead_value,
    last_non_null,
    lag_value,
    running_sum,
)
from tailback.records import ACCIDENT, STREET_KEYS
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import materialize

# Incident types that can cause congestion.
OBSTRUCTIONS = (ACCIDENT, "HAZARD", "ROAD_CLOSED")

# Sentinel larger than any real timestamp, but small enough to add a period without bigint overflow.
_FAR_MILLIS = 2**60


def attach_causes(
    jams: DataFrame, incidents: DataFrame, max_lag: timedelta = 30 * MINUTE
) -> DataFrame:
    """Join each jam to the latest obstruction published on its street up to ``max_lag`` earlier."""
    causes = (
        incidents.filter(
            F.col("incident_type").isin(*OBSTRUCTIONS)
            & all_not_null(*STREET_KEYS, "pub_millis")
        )
        .groupBy(*STREET_KEYS, "pub_millis")
        .agg(
            F.min("id").alias("incident_id"),
            F.min_by("incident_type", "id").alias("incident_type"),
        )
    )
    lag = F.try_subtract("pub_millis", "fact.pub_millis")
    cause = F.struct("fact.incident_id", "fact.incident_type", lag.alias("lag_millis"))
    return (
        as_of_join(materialize(jams), causes, STREET_KEYS, "pub_millis", probe_id="id")
        .withColumn("cause", F.when(lag <= millis(max_lag), cause))
        .select(F.col("id").alias("jam_id"), *STREET_KEYS, "cause.*")
    )


def jam_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each jam to the accident, hazard or closure reported just before it on its street."""
    jams = current(JAM_HISTORY.read(spark, data_dir), *STREET_KEYS, "pub_millis").drop(
        "obs_no"
    )
    history = INCIDENT_HISTORY.read(spark, data_dir)
    return attach_causes(
        jams, current(history, *STREET_KEYS, "pub_millis", "incident_type")
    )


def delay_before_and_after(
    accidents: DataFrame, jam_history: DataFrame, period: timedelta = HOUR
) -> DataFrame:
    """Count and average the delay readings on each accident's street before and after it.

    To avoid a range join between readings and accidents, each accident adds three marker rows to
    its street's timeline. The results come from differences between the running totals at those
    markers.
    """
    readings = (
        observations(
            jam_history.filter(F.col("delay_s") >= 0),
            *STREET_KEYS,
            "observed_at",
            "delay_s",
        )
        .filter(all_not_null(*STREET_KEYS))
        .groupBy(*STREET_KEYS, F.unix_millis("observed_at").alias("at"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(F.col("delay_s").cast(WIDE_INTEGER)).alias("delay"),
        )
    )
    # A null publication time becomes the upper sentinel, where there are no readings.
    clamped_millis = F.greatest(
        F.least("pub_millis", F.lit(_FAR_MILLIS)), F.lit(-_FAR_MILLIS)
    )
    markers = accidents.withColumn("mark", F.explode(F.lit([-1, 0, 1]))).select(
        *STREET_KEYS,
        (clamped_millis + F.col("mark") * millis(period)).alias("at"),
        "id",
        "mark",
    )
    timeline = materialize(union_by_name([readings, markers]))
    # Markers have a null reading count, so they sort before readings with the same timestamp.
    running_totals = SlicedWindow(
        timeline, STREET_KEYS, ["at", "readings", "id"]
    ).apply(
        timeline,
        readings_so_far=running_sum("readings"),
        delay_so_far=running_sum("delay"),
    )

    def diff_totals(total_col: str, start: int, end: int) -> Column:
        sign = F.when(F.col("mark") == end, 1).when(F.col("mark") == start, -1)
        return sum_or_zero(sign * F.col(total_col))

    intervals = {"before": (-1, 0), "after": (0, 1)}
    counts = {
        label: diff_totals("readings_so_far", *span)
        for label, span in intervals.items()
    }
    delays = {
        label: diff_totals("delay_so_far", *span).cast("double")
        for label, span in intervals.items()
    }
    means = {label: F.try_divide(delays[label], counts[label]) for label in intervals}
    return (
        running_totals.filter(F.col("mark").isNotNull())
        .groupBy("id")
        .agg(
            *(count.alias(f"readings_{label}") for label, count in counts.items()),
            *(mean.alias(f"mean_delay_{label}_s") for label, mean in means.items()),
        )
    )


def accident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the street's mean delay in the hour before and the hour after each accident."""
    history = INCIDENT_HISTORY.read(spark, data_dir)
    incidents = current(history, *STREET_KEYS, "pub_millis", "incident_type")
    accidents = incidents.filter(F.col("incident_type") == ACCIDENT)
    return delay_before_and_after(accidents, JAM_HISTORY.read(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents within an hour and a kilometre of an earlier one, but over 150 metres away.

    Anything closer is more likely a duplicate report of the same accident.
    """
    history = INCIDENT_HISTORY.read(spark, data_dir)
    accidents = current_with_coords(history, "incident_type", "pub_millis").filter(
        (F.col("incident_type") == ACCIDENT)
        & F.col("pub_millis").isNotNull()
        & has_valid_position()
    )
    secondary = find_nearest_earlier(
        accidents, SearchBounds(min_m=150, max_m=1000, max_lag=HOUR)
    )
    return secondary.withColumnRenamed("nearest_id", "primary_id")


def primary_street_cells(incidents: DataFrame, cells_per_degree: int = 32) -> DataFrame:
    """Return the grid cell with the most incidents per street, breaking ties west, then south."""
    return (
        incidents.filter(all_not_null(*STREET_KEYS) & coordinates_in_range())
        .groupBy(*STREET_KEYS, *grid_cell(cells_per_degree))
        .count()
        .groupBy(*STREET_KEYS)
        .agg(
            F.min_by(
                F.struct(*CELL_COLUMNS), F.struct(-F.col("count"), *CELL_COLUMNS)
            ).alias("home")
        )
        .select(*STREET_KEYS, "home.*")
    )


def _latest_on_two_streets(jams: DataFrame) -> DataFrame:
    """Return the ``latest`` jam and the latest on ``another`` street per cell and publication time.

    For any later jam, one of these two is the most recent jam on a street other than its own.
    """
    # Sorting descending by the time's bitwise NOT, then id, puts each timestamp's lowest id last.
    jams = jams.withColumns(
        {
            "age": F.bitwise_not("pub_millis"),
            "latest": F.struct("pub_millis", "id", "street"),
        }
    )
    window = SlicedWindow(jams, ["city", *CELL_COLUMNS], ["age", "id"], descending=True)
    with_adjacent = window.apply(
        jams, before=lag_value("latest"), next_age=lead_value("age")
    )
    previous_street_jam = F.when(
        F.col("before.street") != F.col("street"), F.col("before")
    )
    return (
        window.apply(with_adjacent, another=last_non_null(previous_street_jam))
        .filter(~F.col("age").eqNullSafe(F.col("next_age")))
        .select("city", *CELL_COLUMNS, "pub_millis", "latest", "another")
    )


def attach_parent_jams(
    jams: DataFrame, street_cells: DataFrame, max_lag: timedelta = 10 * MINUTE
) -> DataFrame:
    """Add ``parent_id``: the latest jam up to ``max_lag`` earlier on a different, nearby street.

    Streets are nearby if their primary grid cells are the same or adjacent.
    """
    jams = materialize(
        lookup_join(
            jams.select("id", *STREET_KEYS, "pub_millis"), street_cells, STREET_KEYS
        )
    )
    linkable = jams.filter(all_not_null("cell_x", "pub_millis"))
    # Each jam explodes into nine probe rows, so repartition before the fan-out.
    nearby_cells = F.inline(neighbouring_cells())
    probe_count = linkable.select(nearby_cells).count()
    probes = repartition_by_row_count(linkable, probe_count, "id").select(
        "id", *STREET_KEYS, "pub_millis", nearby_cells
    )
    latest_jams = _latest_on_two_streets(linkable)
    joined = as_of_join(
        probes,
        latest_jams,
        ["city", *CELL_COLUMNS],
        "pub_millis",
        "id",
        strictly_before=True,
    )

    candidate = F.expr("IF(fact.latest.street = street, fact.another, fact.latest)")
    lag = F.try_subtract("pub_millis", candidate["pub_millis"])
    candidates = joined.filter(lag <= millis(max_lag)).select(
        "id", lag.alias("lag"), candidate["id"].alias("parent_id")
    )
    # A jam's candidates come from different cells, so map-side aggregation would combine few rows.
    parents = (
        repartition_by_row_count(candidates, probe_count, "id")
        .groupBy("id")
        .agg(F.min(F.struct("lag", "parent_id"))["parent_id"].alias("parent_id"))
    )
    return jams.join(parents, "id", "left")


def trace_congestion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each jam back through earlier jams on nearby streets to the root of its chain."""
    jams = current(JAM_HISTORY.read(spark, data_dir), *STREET_KEYS, "pub_millis")
    street_cells = primary_street_cells(
        current_with_coords(INCIDENT_HISTORY.read(spark, data_dir), *STREET_KEYS)
    )
    return find_roots(
        attach_parent_jams(jams, street_cells), locality=["city", "pub_millis"]
    )
