"""Weekly seasonality model per city, used for forecasting and hourly anomaly detection.

Records are first counted per city and hour. All windows run over those counts, so their size is
bounded by the time range rather than the record count.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.functions.numbers import count_at_most, floor_div, null_if_negative
from tailback.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    epoch_millis,
    hour_of_day,
    hour_of_week,
    millis,
    slot_number,
    slot_start,
)
from tailback.models.predictions import TRAINING_END
from tailback.operators.joins import union_by_name
from tailback.operators.latest import first_values, aggregate_per_record
from tailback.operators.series import densify
from tailback.records import ACCIDENT
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import materialize

# Seasonal components from coarse to fine, as (grouping columns, prior strength). The prior strength
# is the expected event count at which a component's own counts weigh as much as the coarser fit.
SEASONAL_COMPONENTS = (
    (("week_day",), 20),
    (("day_hour",), 2),
    (("is_weekend", "day_hour"), 10),
    (("week_day", "day_hour"), 60),
)
COUNT_COLUMNS = ("incidents", "accidents", "jams")
# Variance floor: assume delays vary by at least 10%, even if a city's few samples are all equal.
MIN_LOG_DELAY_VARIANCE = 0.01
# Longer outages collapse to one row, so an outlier date decades away cannot inflate the output.
MAX_ITEMISED_OUTAGE_HOURS = HOURS_PER_WEEK


def _with_calendar_features(series: DataFrame) -> DataFrame:
    week_day = floor_div(hour_of_week(F.col("hour")), 24)
    return series.withColumns(
        {
            "week_day": week_day,
            "is_weekend": week_day >= 5,
            "day_hour": hour_of_day(F.col("hour")),
        }
    )


def _polled_days(hourly: DataFrame) -> list[int]:
    """Return the sorted days with a record in any city. Other days are treated as not polled."""
    return sorted(hourly.agg(F.collect_set(floor_div(F.col("hour"), 24))).first()[0])


def _zero_fill_hours(hourly: DataFrame) -> DataFrame:
    """Return one row per city and polled hour, filling missing hours with zeros."""
    polled_days = _polled_days(hourly)
    days = F.lit(polled_days).cast("array<bigint>")
    hour = F.col("hour")
    day = floor_div(hour, 24)
    day_hour = hour_of_day(hour)
    # Map polled days to a contiguous index for densifying, then map back to epoch hours.
    dense_hour = (count_at_most(days, len(polled_days), day) - 1) * 24 + day_hour
    epoch_hour = F.get(days, day.cast("int")) * 24 + day_hour
    min_hour, max_hour = hourly.agg(F.min(hour), F.max(hour)).first()
    return (
        densify(
            hourly.withColumn("hour", dense_hour),
            ["city"],
            "hour",
            range(24 * len(polled_days)),
        )
        .withColumn("hour", epoch_hour)
        .filter(hour.between(F.lit(min_hour), F.lit(max_hour)))
        .fillna(0)
    )


def weekly_rates(
    series: DataFrame, count_cols: dict[str, str], exposure: Column
) -> DataFrame:
    """Add the expected hourly rate of each count, where a row covers ``exposure`` hours of a city.

    ``count_cols`` maps output rate columns to input count columns. Each rate starts at the city
    mean and is scaled by the observed-to-expected ratio of each seasonal component. The ratio is
    shrunk toward 1 as in a gamma-Poisson model, which smooths small cities and preserves detail in
    large ones.
    """
    city_window = Window.partitionBy("city")
    series = series.withColumns(
        {
            rate: F.sum(count).over(city_window) / F.sum(exposure).over(city_window)
            for rate, count in count_cols.items()
        }
    )
    for season_cols, prior in SEASONAL_COMPONENTS:
        season_window = Window.partitionBy("city", *season_cols)
        series = series.withColumns(
            {
                rate: F.col(rate)
                * (F.sum(count).over(season_window) + prior)
                / (F.sum(F.col(rate) * exposure).over(season_window) + prior)
                for rate, count in count_cols.items()
            }
        )
    return series


def forecast_week(history: DataFrame, start: datetime) -> DataFrame:
    """Use earlier jams to forecast hourly new jams per city for a week from midnight ``start``."""
    first_hour = epoch_millis(start) // millis(HOUR)
    hour = F.col("hour")
    is_past = F.col("hour") < first_hour
    hourly = materialize(
        aggregate_per_record(history, *first_values("city"))
        .filter(F.col("city").isNotNull())
        .groupBy("city", slot_number("first_seen", HOUR).alias("hour"))
        .count()
        .filter(hour < first_hour + HOURS_PER_WEEK)
    )
    polled_days = _polled_days(hourly.filter(is_past))
    weekday_counts = [
        sum(day % 7 == remainder for day in polled_days) for remainder in range(7)
    ]
    exposure = F.get(
        F.lit(weekday_counts), F.pmod(floor_div(hour, 24), F.lit(7)).cast("int")
    )

    forecast_hour = first_hour + F.pmod(hour - first_hour, F.lit(HOURS_PER_WEEK))
    hour_of_week_counts = hourly.groupBy("city", forecast_hour.alias("hour")).agg(
        F.sum(F.when(is_past, F.col("count"))).alias("earlier_jams"),
        F.sum(F.when(~is_past, F.col("count"))).alias("new_jams"),
    )
    week = densify(
        hour_of_week_counts,
        ["city"],
        "hour",
        range(first_hour, first_hour + HOURS_PER_WEEK),
    )
    cities_with_history = (
        week.withColumn(
            "known", F.count("earlier_jams").over(Window.partitionBy("city")) > 0
        )
        .filter("known")
        .fillna(0)
    )
    forecast = weekly_rates(
        _with_calendar_features(cities_with_history),
        {"forecast_jams": "earlier_jams"},
        exposure,
    )
    hour_start = slot_start(hour, HOUR).alias("hour_start")
    return forecast.select("city", hour_start, "new_jams", "forecast_jams")


def forecast_city_jams(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Forecast each city's new jams for every hour of the week after the cutoff."""
    return forecast_week(JAM_HISTORY.read(spark, data_dir), cutoff)


def _aggregate_city_hours(
    incident_history: DataFrame, jam_history: DataFrame
) -> DataFrame:
    """Aggregate record counts and log-delay statistics by city and first-seen hour."""
    incidents = aggregate_per_record(
        incident_history, *first_values("city", "incident_type")
    )
    jams = aggregate_per_record(jam_history, *first_values("city", "delay_s"))
    log_delay = F.log1p(null_if_negative("delay_s"))
    hourly = materialize(
        union_by_name(
            [
                incidents.withColumn("incident", F.lit(1)),
                jams.withColumn("jam", F.lit(1)),
            ]
        )
        .filter(F.col("city").isNotNull())
        .groupBy("city", slot_number("first_seen", HOUR).alias("hour"))
        .agg(
            F.count("incident").alias("incidents"),
            F.count_if(F.col("incident_type") == ACCIDENT).alias("accidents"),
            F.count("jam").alias("jams"),
            F.count(log_delay).alias("delays"),
            F.sum(log_delay).alias("delay_sum"),
            F.sum(log_delay * log_delay).alias("delay_squares"),
        )
    )
    return _with_calendar_features(_zero_fill_hours(hourly))


def _with_count_scores(series: DataFrame) -> DataFrame:
    """Add each count's expected value and Poisson deviance residual, scaled for city dispersion.

    The seasonal model is fitted twice. Spikes are clipped for the second fit so that they do not
    inflate the baseline for the same hour on other days.
    """
    series = weekly_rates(
        series, {f"expected_{name}": name for name in COUNT_COLUMNS}, F.lit(1)
    )
    for name in COUNT_COLUMNS:
        expected = F.col(f"expected_{name}")
        upper_bound = expected + 3 * F.sqrt(expected) + 1
        series = series.withColumn(f"trimmed_{name}", F.least(name, upper_bound))
    trimmed_cols = {f"expected_{name}": f"trimmed_{name}" for name in COUNT_COLUMNS}
    series = weekly_rates(series, trimmed_cols, F.lit(1))

    city_window = Window.partitionBy("city")
    scores = {}
    for name in COUNT_COLUMNS:
        observed = F.col(name)
        expected = F.col(f"expected_{name}")
        log_term = F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        deviance = F.greatest(2 * (log_term - observed + expected), F.lit(0))
        sum_sq_residuals = F.sum(F.pow(F.col(f"trimmed_{name}") - expected, 2)).over(
            city_window
        )
        dispersion = F.greatest(
            F.try_divide(sum_sq_residuals, F.sum(expected).over(city_window)), F.lit(1)
        )
        scores[f"{name}_score"] = F.signum(observed - expected) * F.sqrt(
            deviance / dispersion
        )
    return series.withColumns(scores)


def _with_delay_score(series: DataFrame, prior_jams: int = 20) -> DataFrame:
    """Add the hourly geometric mean delay, its expected value, and a z-score for the difference."""
    city_window = Window.partitionBy("city")
    hour_window = Window.partitionBy("city", "day_hour")

    def city_mean(sum_col: str) -> Column:
        return F.try_divide(
            F.sum(sum_col).over(city_window), F.sum("delays").over(city_window)
        )

    observed = F.try_divide("delay_sum", "delays")
    expected = (
        F.sum("delay_sum").over(hour_window) + prior_jams * city_mean("delay_sum")
    ) / (F.sum("delays").over(hour_window) + prior_jams)
    variance = city_mean("delay_squares") - F.pow(city_mean("delay_sum"), 2)
    variance = F.greatest(variance, F.lit(MIN_LOG_DELAY_VARIANCE))
    z_score = F.coalesce(
        (observed - expected) * F.sqrt(F.col("delays") / variance), F.lit(0.0)
    )
    dispersion = F.greatest(
        F.avg(F.least(F.pow("errors", 2), F.lit(25))).over(city_window), F.lit(1)
    )
    return series.withColumns(
        {
            "typical_delay_s": F.expm1(observed),
            "expected_delay_s": F.expm1(expected),
            "errors": z_score,
        }
    ).withColumn("delay_score", F.col("errors") / F.sqrt(dispersion))


def _find_outages(scored: DataFrame) -> DataFrame:
    """Return outage rows for gaps in each city's scored hours, with mean-rate expected counts."""
    city_window = Window.partitionBy("city")
    hour = F.col("hour")
    missing_hours = F.lead(hour).over(city_window.orderBy(hour)) - hour - 1
    rates = [
        F.avg(f"expected_{name}").over(city_window).alias(name)
        for name in COUNT_COLUMNS
    ]
    gaps = scored.select("city", hour, missing_hours.alias("missing"), *rates).filter(
        "missing > 0"
    )
    hours_per_row = F.when(
        F.col("missing") > MAX_ITEMISED_OUTAGE_HOURS, F.col("missing")
    ).otherwise(1)
    return gaps.select(
        "city",
        F.explode(F.sequence(hour + 1, hour + F.col("missing"), hours_per_row)).alias(
            "hour"
        ),
        hours_per_row.alias("hours"),
        *(F.lit(0).alias(name) for name in COUNT_COLUMNS),
        *(
            (hours_per_row * F.col(name)).alias(f"expected_{name}")
            for name in COUNT_COLUMNS
        ),
        F.lit("outage").alias("signal"),
        (-F.sqrt(2 * hours_per_row * (F.col("incidents") + F.col("jams")))).alias(
            "score"
        ),
        F.lit(True).alias("is_anomaly"),
    )


def score_city_hours(
    incident_history: DataFrame, jam_history: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score each city and hour against the city's baseline for that hour of the week.

    ``signal`` is the metric with the largest deviation and ``score`` is its size in standard
    deviations, negative when below the baseline. An hour is an anomaly if its absolute score is at
    least ``threshold``.

    Days with no records in any city are excluded from the fit and flagged as anomalies with the
    signal ``outage``. A long outage is collapsed to one row, with its duration in ``hours``.
    """
    scored = _with_delay_score(
        _with_count_scores(_aggregate_city_hours(incident_history, jam_history))
    )
    deviations = (
        F.expr(
            f"struct(abs({name}_score) AS size, '{name}' AS signal, {name}_score AS score)"
        )
        for name in (*COUNT_COLUMNS, "delay")
    )
    polled_hours = materialize(
        scored.withColumn("worst", F.greatest(*deviations))
        .select("*", "worst.signal", "worst.score", F.lit(1).alias("hours"))
        .withColumn("is_anomaly", F.col("worst.size") >= threshold)
    )
    return union_by_name([polled_hours, _find_outages(polled_hours)]).select(
        "city",
        slot_start(F.col("hour"), HOUR).alias("hour_start"),
        "hours",
        *(column for name in COUNT_COLUMNS for column in (name, f"expected_{name}")),
        "typical_delay_s",
        "expected_delay_s",
        "signal",
        "score",
        "is_anomaly",
    )


def detect_city_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a city's incidents, jams or delays deviate from its weekly baseline."""
    return score_city_hours(
        INCIDENT_HISTORY.read(spark, data_dir), JAM_HISTORY.read(spark, data_dir)
    )
