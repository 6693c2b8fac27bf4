"""Daily metrics per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.folders import Folder
from tailback.functions.numbers import sum_or_zero, null_if_negative
from tailback.functions.times import DAY, slot_number, utc_date
from tailback.operators.joins import union_by_name
from tailback.operators.latest import first_values, aggregate_per_record
from tailback.operators.series import densify, observed_periods
from tailback.records import ACCIDENT, SEVERE_THRESHOLD
from tailback.sinks.files import overwrite_partitions_and_read
from tailback.sources.replay import split_into_batches
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import unique_path


def daily_observations(incidents: DataFrame, jams: DataFrame) -> DataFrame:
    """Union the incident and jam histories and select the columns the daily report needs."""
    histories = [
        incidents.withColumn("is_jam", F.lit(False)),
        jams.withColumn("is_jam", F.lit(True)),
    ]
    return union_by_name(histories).select(
        "obs_no",
        "is_jam",
        "id",
        "city",
        utc_date("observed_at").alias("obs_date"),
        (F.col("incident_type") == ACCIDENT).alias("accident"),
        (F.col("severity") >= SEVERE_THRESHOLD).alias("severe"),
        null_if_negative("delay_s").alias("delay_s"),
    )


def _daily_facts(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per record, city and date. Can be reapplied to merge existing facts."""
    return (
        observations.filter(F.col("id").isNotNull())
        .groupBy("is_jam", "id", "city", "obs_date")
        .agg(*(F.max(name).alias(name) for name in ("accident", "severe", "delay_s")))
    )


class DailyReport:
    """An incrementally updated table of incident and jam metrics per city and date.

    Distinct counts are not additive, so the report is backed by a narrow fact table with one row
    per record, city and date in each batch. A batch recomputes only its own dates from those facts.
    Facts are merged with max, so replaying a batch or retrying a partial write is idempotent.
    """

    SCHEMA = (
        "city string, obs_date date, incidents bigint, accidents bigint, jams bigint, "
        "severe_jams bigint, peak_delay_sum_s bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._facts = f"{path}/facts"
        self._report = Folder(spark, f"{path}/report").create().path

    def add(self, observations: DataFrame) -> None:
        """Merge a batch of ``daily_observations`` into the report, however late it arrives."""
        dates = observations.agg(F.collect_set("obs_date")).first()[0]
        new_facts = _daily_facts(observations).hint("rebalance", "obs_date")
        new_facts.write.mode("append").partitionBy("obs_date").parquet(self._facts)

        facts = self._spark.read.schema(new_facts.schema).parquet(self._facts)
        metrics = (
            _daily_facts(facts.filter(F.col("obs_date").isin(dates)))
            .groupBy("city", "obs_date")
            .agg(
                F.count_if(~F.col("is_jam")).alias("incidents"),
                F.count_if("accident").alias("accidents"),
                F.count_if("is_jam").alias("jams"),
                F.count_if("severe").alias("severe_jams"),
                sum_or_zero("delay_s").alias("peak_delay_sum_s"),
            )
        )
        overwrite_partitions_and_read(metrics, self._report, "obs_date")

    def read(self) -> DataFrame:
        report = self._spark.read.schema(self.SCHEMA).parquet(self._report)
        return report.select(*StructType.fromDDL(self.SCHEMA).names)


def city_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily table of incidents, accidents, jams and delay per city in arrival order."""
    report = DailyReport(spark, out_dir or unique_path(spark, "city_daily_report"))
    incidents = INCIDENT_HISTORY.read(spark, data_dir)
    jams = JAM_HISTORY.read(spark, data_dir)
    for batch in split_into_batches(daily_observations(incidents, jams), "obs_no"):
        report.add(batch)
    return report.read()


def jam_trend(history: DataFrame) -> DataFrame:
    """Count new jams per city for every date the history spans, with week-over-week change."""
    counts = (
        aggregate_per_record(history, *first_values("city"))
        .filter(F.col("city").isNotNull())
        .groupBy("city", slot_number("first_seen", DAY).alias("day"))
        .agg(F.count("*").alias("new_jams"))
    )
    days = observed_periods(history, DAY)
    city_window = Window.partitionBy("city").orderBy("day")
    rolling_mean = F.avg("new_jams").over(city_window.rowsBetween(-6, 0))
    return (
        densify(counts, ["city"], "day", days)
        .fillna(0, ["new_jams"])
        .select(
            "city",
            F.date_from_unix_date(F.col("day").cast("int")).alias("obs_date"),
            "new_jams",
            F.when(F.col("day") >= days.start + 6, rolling_mean).alias("mean_7d"),
            (
                F.try_divide("new_jams", F.lag("new_jams", 7).over(city_window)) - 1
            ).alias("week_change"),
        )
    )


def city_jam_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new jams per city and day, with a seven-day rolling mean and week-over-week change."""
    return jam_trend(JAM_HISTORY.read(spark, data_dir))
