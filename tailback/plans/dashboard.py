"""Common queries for a traffic dashboard.

Every poll repeats all active records, so unless stated otherwise these jobs count current
records, meaning the latest observation of each.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.functions.compare import all_of, all_not_null
from tailback.functions.numbers import floor_div, sum_or_zero, null_if_negative
from tailback.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    epoch_millis,
    hour_of_week,
    publication_slot,
    slot_number,
)
from tailback.operators.joins import union_by_name
from tailback.operators.latest import current, observations
from tailback.operators.medians import value_counts, weighted_median
from tailback.operators.ranking import top_per_group
from tailback.operators.series import densify
from tailback.records import ACCIDENT, KINDS, STREET_KEYS
from tailback.sources.tables import HISTORY, INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import materialize


def search(
    history: DataFrame,
    equals: Mapping[str, object],
    street_text: str | None,
    published: tuple[datetime | None, datetime | None],
    show: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the newest current records matching column values, a street substring and a period.

    Street matching is case-insensitive, the end of ``published`` is exclusive, and ``None``
    disables a filter. Filters are pushed down to the scan. For all other rows only ``id`` and
    ``obs_no`` are read, to drop matches superseded by a later observation.
    """
    start, end = published
    conditions = [
        all_not_null("id"),
        *(F.col(name) == value for name, value in equals.items()),
    ]
    if start:
        conditions.append(F.col("pub_millis") >= epoch_millis(start))
    if end:
        conditions.append(F.col("pub_millis") < epoch_millis(end))
    if street_text is not None:
        conditions.append(F.lower("street").contains(street_text.lower()))
    candidates = materialize(
        current(history.filter(all_of(conditions)), *show, "pub_millis")
    )
    hits = (
        history.select("id", F.col("obs_no").alias("arrival"))
        .join(candidates, "id")
        .groupBy(*candidates.columns)
        .agg(F.max("arrival").alias("last_arrival"))
        .filter("obs_no = last_arrival")
    )
    newest_first = [F.desc("pub_millis"), F.asc("id")]
    hit_no = F.row_number().over(Window.orderBy(*newest_first)).alias("hit_no")
    total = hits.agg(F.count("*")).scalar().alias("total_hits")
    return (
        hits.orderBy(*newest_first)
        .limit(limit)
        .select(hit_no, "id", *show, "pub_millis", total)
    )


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a saved search for the 100 newest mid-March accidents with "vía" in the street name."""
    return search(
        INCIDENT_HISTORY.read(spark, data_dir),
        equals={"incident_type": ACCIDENT},
        street_text="vía",
        published=(
            datetime(2024, 3, 11, tzinfo=UTC),
            datetime(2024, 3, 25, tzinfo=UTC),
        ),
        show=[*STREET_KEYS, "subtype", "reliability"],
        limit=100,
    )


def break_down(incidents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up incident counts and ratings; ``depth`` is the number of grouping columns in a level.

    Subtotals are computed from pre-aggregated groups to avoid expanding every incident per level.
    """
    pre_aggregated = incidents.groupBy(*by).agg(
        F.count("*").alias("incidents"),
        F.sum(F.col("reliability").cast("double")).alias("reliability_sum"),
        F.count("reliability").alias("reliability_count"),
        F.sum(F.col("report_rating").cast("double")).alias("rating_sum"),
        F.count("report_rating").alias("rating_count"),
        sum_or_zero("n_thumbs_up").alias("thumbs_up"),
    )

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
            f"mean_{name}"
        )

    levels = pre_aggregated.rollup(*by).agg(
        (len(by) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("incidents").alias("incidents"),
        mean("reliability"),
        mean("rating"),
        F.sum("thumbs_up").alias("thumbs_up"),
    )
    return levels.select(
        "depth", *by, "incidents", "mean_reliability", "mean_rating", "thumbs_up"
    )


def incident_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents by country, city, type and subtype, with subtotals at every level."""
    by = ["country", "city", "incident_type", "subtype"]
    history = INCIDENT_HISTORY.read(spark, data_dir)
    return break_down(
        current(history, *by, "reliability", "report_rating", "n_thumbs_up"), by
    )


def summarize_jams(jams: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate speed, length, delay and severity per group. Negative delays mark blocked roads."""
    delay_counts = value_counts(
        jams.withColumn("delay", null_if_negative("delay_s")),
        by,
        "delay",
        F.count("*").alias("jams"),
        F.count_if(F.col("delay_s") < 0).alias("blocked"),
        F.sum(F.col("speed_kmh").cast("double")).alias("speed_sum"),
        F.count("speed_kmh").alias("speed_count"),
        F.sum("length_m").alias("length_m"),
        F.max("severity").alias("severity"),
    )
    delay_sum = F.sum(F.col("delay").cast("double") * F.col("weight"))
    measures = {
        "jams": F.sum("jams"),
        "blocked_jams": F.sum("blocked"),
        "mean_speed_kmh": F.try_divide(F.sum("speed_sum"), F.sum("speed_count")),
        "total_length_m": F.sum("length_m"),
        "mean_delay_s": F.try_divide(delay_sum, F.sum("weight")),
    }
    summary = weighted_median(
        delay_counts,
        by,
        "delay",
        "median_delay_s",
        F.max("severity").alias("max_severity"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return summary.select(*by, *measures, "median_delay_s", "max_severity")


def jam_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute jam speed, length, severity, mean and exact median delay per city and road type."""
    history = JAM_HISTORY.read(spark, data_dir)
    by = ["city", "road_type"]
    return summarize_jams(
        current(history, *by, "speed_kmh", "length_m", "delay_s", "severity"), by
    )


def rank_streets(incidents: DataFrame, jams: DataFrame, limit: int) -> DataFrame:
    """Rank each city's worst streets by each of three metrics, breaking ties by street name."""
    scores = (
        union_by_name(
            [
                incidents.withColumn("incident", F.lit(1)),
                jams.withColumn("jam", F.lit(1)),
            ]
        )
        .filter(all_not_null(*STREET_KEYS))
        .groupBy(*STREET_KEYS)
        .agg(
            F.count("incident").alias("incidents"),
            F.count("jam").alias("jams"),
            F.sum(null_if_negative("delay_s")).alias("delay"),
        )
        .unpivot(list(STREET_KEYS), ["incidents", "jams", "delay"], "metric", "score")
        .filter(F.col("score") > 0)
    )
    worst_first = [F.desc("score"), "street"]
    ranked = top_per_group(
        scores, ["metric", "city"], worst_first, limit, "street_rank"
    )
    return ranked.select("metric", "city", "street_rank", "street", "score")


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ten worst streets by incidents, by jams and by total delay."""
    incidents = current(INCIDENT_HISTORY.read(spark, data_dir), *STREET_KEYS)
    jams = current(JAM_HISTORY.read(spark, data_dir), *STREET_KEYS, "delay_s")
    return rank_streets(incidents, jams, limit=10)


def count_by_publication(
    records: DataFrame, by: Sequence[str], interval: timedelta = HOUR
) -> DataFrame:
    """Count batch or streaming records per group and publication interval."""
    return (
        records.withColumn(
            "interval_start", publication_slot(F.col("pub_millis"), interval)
        )
        .filter(F.col("interval_start").isNotNull())
        .groupBy(*by, "interval_start")
        .agg(F.count("*").alias("records"))
    )


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct incidents and jams per country and publication hour."""
    records = union_by_name(
        current(
            HISTORY[kind].read(spark, data_dir), "country", "pub_millis"
        ).withColumn("kind", F.lit(kind.name))
        for kind in KINDS
    )
    counts = count_by_publication(records, ["kind", "country"])
    return counts.withColumnRenamed("interval_start", "hour_start")


def weekly_heatmap(history: DataFrame) -> DataFrame:
    """Count jam observations per city and hour of the week, with length-weighted mean speed."""
    hourly_history = history.filter(all_not_null("id", "city")).withColumn(
        "cell", hour_of_week(slot_number("observed_at", HOUR))
    )
    length = F.col("length_m").cast("double")
    weight = F.when(F.col("speed_kmh").isNotNull() & (length > 0), length)
    cells = (
        observations(hourly_history, "id", "city", "cell", "speed_kmh", "length_m")
        .groupBy("city", "cell")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("id").alias("jams"),
            (F.sum(weight * F.col("speed_kmh")) / F.sum(weight)).alias(
                "mean_speed_kmh"
            ),
        )
    )
    return (
        densify(cells, ["city"], "cell", range(HOURS_PER_WEEK))
        .fillna(0, ["observations", "jams"])
        .select(
            "city",
            (floor_div(F.col("cell"), 24) + 1).cast("int").alias("week_day"),
            (F.col("cell") % 24).alias("day_hour"),
            "observations",
            "jams",
            "mean_speed_kmh",
        )
    )


def jam_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense jam heatmap per city, by weekday (1 is Monday) and UTC observation hour."""
    return weekly_heatmap(JAM_HISTORY.read(spark, data_dir))
