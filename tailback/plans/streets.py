"""Street-level congestion analysis. Streets are keyed by exact city and street name."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.functions.compare import all_not_null
from tailback.functions.numbers import floor_div
from tailback.functions.text import normalized_name_key
from tailback.functions.times import HOUR, MINUTE, hour_of_day, slot_number
from tailback.operators.cooccurrence import frequent_pairs
from tailback.operators.intervals import with_session_start
from tailback.operators.joins import lookup_join, union_by_name
from tailback.operators.latest import last_values, observations, aggregate_per_record
from tailback.operators.medians import value_counts, weighted_median
from tailback.operators.ordered import SlicedWindow
from tailback.records import KINDS, STREET_KEYS
from tailback.sources.tables import HISTORY, JAM_HISTORY
from tailback.workspace import materialize


def congestion_episodes(
    history: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Sessionize each street's jams into episodes with no gap longer than ``max_gap``."""
    jams = aggregate_per_record(
        history, *last_values(*STREET_KEYS), F.max("severity").alias("severity")
    )
    jams = materialize(jams.filter(all_not_null(*STREET_KEYS)))
    street_window = SlicedWindow(jams, STREET_KEYS, ["first_seen", "id"])
    return (
        with_session_start(jams, street_window, "last_seen", max_gap)
        .groupBy(*STREET_KEYS, F.col("spell_start").alias("started_at"))
        .agg(
            F.max("last_seen").alias("ended_at"),
            F.count("*").alias("jams"),
            F.max("severity").alias("max_severity"),
        )
    )


def street_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each street's overlapping and adjacent jams into continuous congestion episodes."""
    return congestion_episodes(JAM_HISTORY.read(spark, data_dir))


def daily_streaks(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the longest streak of jammed days per street and hour of day, the earliest on ties.

    The window runs over one row per date, regardless of how many jams the street has.
    """
    hour = slot_number("observed_at", HOUR)
    keys = [*STREET_KEYS, "day_hour"]
    jammed_hours = (
        history.filter(all_not_null("id", *STREET_KEYS))
        .select(
            *STREET_KEYS,
            hour_of_day(hour).alias("day_hour"),
            floor_div(hour, 24).alias("day")
        )
        .distinct()
    )
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("day")
    )
    longest_streak_start = F.max_by("first_day", F.struct("days", -F.col("first_day")))
    return (
        jammed_hours.withColumn("run", streak_id)
        .groupBy(*keys, "run")
        .agg(F.count("*").alias("days"), F.min("day").cast("int").alias("first_day"))
        .groupBy(*keys)
        .agg(
            F.sum("days").alias("jammed_days"),
            F.max("days").alias("streak_days"),
            F.date_from_unix_date(longest_streak_start).alias("streak_start"),
        )
        .filter(F.col("streak_days") >= min_days)
    )


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets that are jammed at the same UTC hour on at least three consecutive days."""
    return daily_streaks(JAM_HISTORY.read(spark, data_dir))


def delay_outliers(
    history: DataFrame, min_jams: int = 5, mad_threshold: float = 5
) -> DataFrame:
    """Find jams with high peak delays for their street, using median absolute deviation (MAD)."""
    peak_delay = F.col("peak_delay_s")
    jams = materialize(
        aggregate_per_record(
            history, *last_values(*STREET_KEYS), F.max("delay_s").alias("peak_delay_s")
        )
        .filter(all_not_null(*STREET_KEYS) & (peak_delay >= 0))
        .select("id", *STREET_KEYS, peak_delay)
    )
    counts = value_counts(jams, STREET_KEYS, "peak_delay_s")
    jam_count = F.sum("weight").alias("jams")
    medians = weighted_median(
        counts, STREET_KEYS, "peak_delay_s", "median_s", jam_count
    )
    excess_delay = peak_delay - F.col("median_s")
    deviations = lookup_join(
        counts, medians.filter(F.col("jams") >= min_jams), STREET_KEYS, "inner"
    )
    deviations = materialize(deviations.withColumn("distance", F.abs(excess_delay)))
    baselines = weighted_median(
        deviations,
        STREET_KEYS,
        "distance",
        "mad_s",
        F.max("median_s").alias("median_s"),
    )
    return (
        lookup_join(jams, baselines.filter(F.col("mad_s") > 0), STREET_KEYS, "inner")
        .filter(excess_delay > mad_threshold * F.col("mad_s"))
        .select(
            *jams.columns,
            "median_s",
            "mad_s",
            (excess_delay / F.col("mad_s")).alias("score")
        )
    )


def unusual_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jams whose peak delay is far above the median for their street."""
    return delay_outliers(JAM_HISTORY.read(spark, data_dir))


def simultaneous_streets(
    history: DataFrame, slot_duration: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find street pairs that co-occur in at least 2, and at least 1%, of a city's jammed slots."""
    jammed_slots = history.filter(all_not_null("id", *STREET_KEYS)).select(
        F.col("city").alias("group"),
        F.col("street").alias("item"),
        slot_number("observed_at", slot_duration).alias("slot"),
    )
    return frequent_pairs(jammed_slots, min_slots=2, min_percent=1).selectExpr(
        "group AS city",
        "item_a AS street_a",
        "item_b AS street_b",
        "slots_a",
        "slots_b",
        "slots_both",
        "slots_both * group_slots / (slots_a * slots_b) AS lift",
    )


def streets_jammed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets often jammed in the same 15-minute slot. A ``lift`` of 1 means independence."""
    return simultaneous_streets(JAM_HISTORY.read(spark, data_dir))


def canonical_spellings(street_observations: DataFrame) -> DataFrame:
    """Map each street spelling to the most frequent one with the same match key in its city."""
    spellings = materialize(
        street_observations.filter(all_not_null(*STREET_KEYS))
        .groupBy(*STREET_KEYS)
        .agg(F.count("*").alias("observations"))
        .withColumn("match_key", normalized_name_key(F.col("street")))
    )
    most_frequent = F.min_by("street", F.struct(-F.col("observations"), "street"))
    canonical = spellings.groupBy("city", "match_key").agg(
        most_frequent.alias("usual_street")
    )
    return lookup_join(spellings, canonical, ["city", "match_key"])


def unify_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map streets to canonical spellings so case, spacing and accents do not split counts."""
    return canonical_spellings(
        union_by_name(
            observations(HISTORY[kind].read(spark, data_dir), *STREET_KEYS)
            for kind in KINDS
        )
    )
