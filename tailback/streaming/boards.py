"""Incremental aggregates and heavy hitters over the jam stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.functions.compare import all_not_null
from tailback.operators.joins import union_by_name
from tailback.operators.latest import latest_by
from tailback.records import STREET_KEYS
from tailback.sinks.keyed_table import KeyedTable
from tailback.sources.tables import JAM_HISTORY
from tailback.streaming.runner import LiveView, StatefulView
from tailback.streaming.state import KeyedState
from tailback.workspace import cached, unique_path


class CityBoard(StatefulView):
    """Jam count and total length by city and severity, using each jam's latest observation.

    Each batch retracts updated jams from their old groups and adds them to their new ones, so
    the totals never need a full recomputation.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        state_schema = (
            "id string, obs_no bigint, city string, severity bigint, length_m bigint"
        )
        self.state = KeyedState(spark, f"{path}/jams", state_schema, order="obs_no")
        totals_schema = (
            "city string, severity bigint, jams bigint, total_length_m bigint"
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", totals_schema, key=["city", "severity"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset="id").selectExpr(
            "id", "obs_no", "city", "severity", "coalesce(length_m, 0) AS length_m"
        )

    def update(self, batch_df: DataFrame, state_df: DataFrame, batch_id: str) -> None:
        updates = (
            latest_by(batch_df, ["id"], ["obs_no"])
            .join(state_df.select("id", F.struct("*").alias("old")), "id", "left")
            .filter("old IS NULL OR old.obs_no < obs_no")
        )
        with cached(updates):
            if not self._totals.holds(batch_id):
                self._totals.replace(self._totals_after(updates), batch_id)
            self.state.write(updates, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _totals_after(self, updates: DataFrame) -> DataFrame:
        additions = updates.selectExpr(
            "city", "severity", "1 AS jams", "length_m AS total_length_m"
        )
        retractions = updates.filter("old IS NOT NULL").selectExpr(
            "old.city", "old.severity", "-1 AS jams", "-old.length_m AS total_length_m"
        )
        return (
            union_by_name([self._totals.read(), additions, retractions])
            .groupBy("city", "severity")
            .agg(
                *(F.sum(metric).alias(metric) for metric in ("jams", "total_length_m"))
            )
            .filter("jams > 0")
        )


def stream_city_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain jam totals by city and severity as jams are updated."""
    view = CityBoard(spark, out_dir or unique_path(spark, "stream_city_board"))
    return view.follow(JAM_HISTORY.stream(spark, data_dir)).read()


class BusiestStreets(LiveView):
    """Streets with at least a given share of a stream's rows, estimated with a Misra-Gries summary.

    At most ``counters`` streets are retained between batches. For N rows, a street's count is never
    overestimated and is underestimated by at most N / (counters + 1), regardless of batching. See
    Agarwal et al., "Mergeable Summaries" (2012). The summary row with a null street stores N.
    """

    def __init__(
        self, spark: SparkSession, path: str, share: float = 0.005, counters: int = 2000
    ):
        super().__init__(path)
        self._share, self._counters = share, counters
        schema = "city string, street string, estimated_rows bigint"
        self._summary = KeyedTable(spark, f"{path}/summary", schema, key=STREET_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null(*STREET_KEYS)).select(*STREET_KEYS)

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._summary.holds(batch_id):
            return
        estimate = F.col("estimated_rows")
        is_total = F.col("street").isNull()
        counts = batch_df.groupingSets([list(STREET_KEYS), []], *STREET_KEYS).count()
        # The retained streets, plus the grand total and the highest-ranked evicted street.
        max_rows = self._counters + 2
        top_counts = (
            self._summary.read()
            .union(counts)
            .groupBy(*STREET_KEYS)
            .agg(F.sum(estimate).alias("estimated_rows"))
            .orderBy(estimate.desc(), *STREET_KEYS)
            .limit(max_rows)
        )
        window = Window.partitionBy()
        decrement = F.when(
            F.count("*").over(window) == max_rows, F.min(estimate).over(window)
        )
        adjusted = F.when(is_total, estimate).otherwise(
            estimate - F.coalesce(decrement, F.lit(0))
        )
        summary = top_counts.withColumn("estimated_rows", adjusted).filter(estimate > 0)
        self._summary.replace(summary, batch_id)

    def read(self) -> DataFrame:
        summary = self._summary.read()
        total = summary.agg(F.max("estimated_rows")).scalar()
        min_share = self._share - 1 / self._counters
        return summary.filter(
            all_not_null("street") & (F.col("estimated_rows") >= min_share * total)
        )


def approx_busiest_streets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track streets with at least 0.5% of jam observations, using a fixed-size summary."""
    view = BusiestStreets(
        spark, out_dir or unique_path(spark, "approx_busiest_streets")
    )
    return view.follow(JAM_HISTORY.stream(spark, data_dir)).read()
