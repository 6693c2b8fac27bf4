"""Approximate dashboard metrics computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import all_not_null
from tailback.functions.times import utc_date
from tailback.operators.latest import observations
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import unique_path

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column, hashing first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), LOG2_REGISTERS
    )


def distinct_estimate(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def estimate_distinct(history: DataFrame) -> DataFrame:
    """Estimate distinct incidents and reporters per city and date; city totals have a null date."""
    return (
        history.groupBy("city", utc_date("observed_at").alias("obs_date"))
        .agg(
            distinct_sketch("id").alias("ids"),
            distinct_sketch("report_by").alias("handles"),
        )
        .withColumn("obs_date", F.explode(F.array("obs_date", F.lit(None))))
        .groupBy("city", "obs_date")
        .agg(
            distinct_estimate("ids").alias("incidents"),
            distinct_estimate("handles").alias("reporters"),
        )
    )


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents and reporters per city and day in one pass over the history."""
    return estimate_distinct(INCIDENT_HISTORY.read(spark, data_dir))


def daily_reporter_sketches(history: DataFrame) -> DataFrame:
    return (
        history.filter(all_not_null("country", "report_by"))
        .groupBy("country", utc_date("observed_at").alias("obs_date"))
        .agg(distinct_sketch("report_by").alias("sketch"))
    )


def rolling_reporters(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct reporters for each date that has a sketch."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("country", F.date_add("obs_date", "age").alias("obs_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "reporters_1d"
            ),
            distinct_estimate("sketch").alias(f"reporters_{days}d"),
        )
        .filter(F.col("reporters_1d").isNotNull())
    )


def approx_rolling_reporters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch of reporters per country and day, and estimate seven-day totals from them."""
    out_dir = out_dir or unique_path(spark, "approx_rolling_reporters")
    schema = "country string, obs_date date, sketch binary"
    sketches = KeyedTable(
        spark, f"{out_dir}/sketches", schema, key=["country", "obs_date"]
    )
    sketches.write(daily_reporter_sketches(INCIDENT_HISTORY.read(spark, data_dir)))
    return rolling_reporters(sketches.read())


def delay_percentiles(history: DataFrame) -> DataFrame:
    """Estimate delay percentiles over all distinct observations per city and road type."""
    quantiles = F.percentile_approx(
        "delay_s", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        observations(
            history.filter(F.col("delay_s") >= 0), "city", "road_type", "delay_s"
        )
        .groupBy("city", "road_type")
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delays per city and road type."""
    return delay_percentiles(JAM_HISTORY.read(spark, data_dir))
