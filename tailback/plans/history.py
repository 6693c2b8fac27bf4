"""History table maintenance: compaction, and profiling of lateness and completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import all_of
from tailback.functions.numbers import sum_or_zero
from tailback.functions.times import MINUTE, micros, micros_between, utc_date
from tailback.operators.joins import union_by_name
from tailback.operators.latest import observations
from tailback.operators.ordered import SlicedWindow, preceding_max
from tailback.records import AXES, KINDS, RecordKind, flatten_coords
from tailback.session import map_concurrently
from tailback.sinks.files import overwrite_partitions_and_read
from tailback.sources.tables import HISTORY
from tailback.workspace import unique_path

LATENESS_THRESHOLDS_MINUTES = (0, 5, 30, 120, 1440)


def _is_blank(kind: RecordKind) -> Column:
    """Check whether all record fields are null, as happens when a message cannot be parsed."""
    fields = (f"coords.{name}" if name in AXES else name for name in kind.flat_columns)
    return all_of(F.col(field).isNull() for field in fields)


def compact(history: DataFrame, kind: RecordKind, path: str) -> DataFrame:
    """Rewrite a history's date partitions without duplicate or blank rows and return row counts."""
    dated = history.withColumn("obs_date", utc_date("observed_at"))
    is_blank = _is_blank(kind)
    written = overwrite_partitions_and_read(
        dated.filter(~is_blank).dropDuplicates(["obs_no"]), path, "obs_date"
    )
    output_counts = written.groupBy("obs_date").agg(
        F.count("*").alias("rows_kept"), F.count_distinct("id").alias("distinct_ids")
    )
    input_counts = (
        dated.groupBy("obs_date", "obs_no", is_blank.alias("blank"))
        .count()
        .groupBy(F.lit(kind.name).alias("kind"), "obs_date")
        .agg(
            F.sum("count").alias("rows_in"),
            F.sum(F.col("count") - 1).alias("repeats_dropped"),
            F.count_if("blank").alias("blanks_dropped"),
        )
    )
    report = input_counts.join(output_counts, "obs_date", "left").fillna(0)
    return report.select(*input_counts.columns, "rows_kept", "distinct_ids")


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite both histories into daily partitions, dropping duplicate and blank rows."""
    out_dir = out_dir or unique_path(spark, "compact_history")

    def compact_kind(kind: RecordKind) -> DataFrame:
        return compact(
            HISTORY[kind].read(spark, data_dir), kind, f"{out_dir}/kind={kind.name}"
        )

    return union_by_name(map_concurrently(spark, compact_kind, KINDS))


def count_late_rows(
    history: DataFrame, thresholds_minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES
) -> DataFrame:
    """Count rows per ``kind`` that lag the max event time so far by more than each threshold."""
    lateness = micros_between("observed_at", "newest")
    threshold_counts = [
        F.struct(
            F.lit(threshold).alias("wait_minutes"),
            F.count("*").alias("total_rows"),
            F.count_if(lateness > micros(threshold * MINUTE)).alias("late_rows"),
        )
        for threshold in thresholds_minutes
    ]
    return (
        SlicedWindow(history, ["kind"], ["obs_no"])
        .apply(
            observations(history, "kind", "observed_at"),
            newest=preceding_max("observed_at"),
        )
        .groupBy("kind")
        .agg(F.array(*threshold_counts).alias("tallies"))
        .select("kind", F.inline("tallies"))
        .withColumn("late_share", F.col("late_rows") / F.col("total_rows"))
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a stream would treat as late at several thresholds, to tune the watermark."""
    return count_late_rows(
        union_by_name(
            HISTORY[kind].read(spark, data_dir).withColumn("kind", F.lit(kind.name))
            for kind in KINDS
        )
    )


def profile_fields(history: DataFrame, kind: RecordKind) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values per date and field."""
    dated = flatten_coords(history).withColumn("obs_date", utc_date("observed_at"))
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    string_columns = [
        (F.col(name) + 0.0 if name in AXES else F.col(name)).cast("string").alias(name)
        for name in kind.flat_columns
    ]
    value, row_count = F.col("value"), F.col("count")
    return (
        observations(dated, "obs_date", *kind.flat_columns)
        .select("obs_date", *string_columns)
        .unpivot("obs_date", kind.flat_columns, "field_name", "value")
        .groupBy("obs_date", "field_name", "value")
        .count()
        .groupBy(F.lit(kind.name).alias("kind"), "obs_date", "field_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("null_rows"),
            sum_or_zero(F.when(value == "", row_count)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
        )
    )


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every record field per day to detect fields that the feed has started to omit."""
    return union_by_name(
        profile_fields(HISTORY[kind].read(spark, data_dir), kind) for kind in KINDS
    )
