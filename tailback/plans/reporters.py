"""Score incident reporters by activity and trust, and cluster duplicate reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.compare import all_not_null
from tailback.functions.geo import has_valid_position
from tailback.functions.times import MINUTE, millis
from tailback.operators.latest import current, current_with_coords
from tailback.operators.linking import cluster_reports
from tailback.operators.ordered import SlicedWindow, lag_value
from tailback.operators.pagerank import pagerank
from tailback.operators.ranking import rank_by_count
from tailback.records import AXES, STREET_KEYS
from tailback.sources.tables import INCIDENT_HISTORY
from tailback.workspace import materialize

SUBJECT_KEYS = (*STREET_KEYS, "incident_type")


def score_reporters(incidents: DataFrame) -> DataFrame:
    """Compute each reporter's total and confirmed reports, mean reliability, top city and rank."""
    city_stats = (
        incidents.filter(F.col("report_by").isNotNull())
        .groupBy("report_by", "city")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("n_thumbs_up") > 0).alias("confirmed"),
            F.sum(F.col("reliability").cast("double")).alias("reliability"),
            F.count("reliability").alias("rated"),
        )
    )
    city_sort_key = F.when(
        F.col("city").isNotNull(), F.struct(-F.col("reports"), "city")
    )
    scores = city_stats.groupBy("report_by").agg(
        F.sum("reports").alias("reports"),
        F.sum("confirmed").alias("confirmed"),
        F.try_divide(F.sum("reliability"), F.sum("rated")).alias("mean_reliability"),
        F.min_by("city", city_sort_key).alias("home_city"),
    )
    return rank_by_count(materialize(scores), "reports", "activity_rank")


def reporter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reporter by report volume and how often others confirm their reports."""
    history = INCIDENT_HISTORY.read(spark, data_dir)
    return score_reporters(
        current(history, "report_by", "city", "n_thumbs_up", "reliability")
    )


def group_into_events(
    incidents: DataFrame, max_distance_m: float = 150, max_lag: timedelta = 20 * MINUTE
) -> DataFrame:
    """Transitively cluster reports of the same type into events by proximity in space and time."""
    reports = materialize(incidents.select("id", "incident_type", "pub_millis", *AXES))
    can_link = all_not_null("incident_type", "pub_millis", *AXES) & has_valid_position()
    clustered = cluster_reports(
        reports.filter(can_link), ["incident_type"], max_distance_m, max_lag
    )
    singletons = reports.filter(~can_link).selectExpr(
        "id", "id AS event_id", "1L AS event_reports"
    )
    return clustered.toDF(*singletons.columns).union(singletons)


def merge_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate reports into events, each identified by its lowest report id."""
    history = INCIDENT_HISTORY.read(spark, data_dir)
    return group_into_events(
        current_with_coords(history, "incident_type", "pub_millis")
    )


def endorsements(reports: DataFrame, max_lag: timedelta = 30 * MINUTE) -> DataFrame:
    """Build weighted edges from each reporter to the previous one for the same street and type."""
    complete_reports = reports.filter(
        all_not_null("report_by", *SUBJECT_KEYS, "pub_millis")
    )
    return (
        SlicedWindow(reports, SUBJECT_KEYS, ["pub_millis", "id"])
        .apply(complete_reports, before=lag_value(F.struct("report_by", "pub_millis")))
        .filter(F.try_subtract("pub_millis", "before.pub_millis") <= millis(max_lag))
        .selectExpr("report_by AS source", "before.report_by AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def rank_by_trust(incidents: DataFrame) -> DataFrame:
    """Compute each reporter's endorsement count and PageRank in the endorsement graph."""
    reports = materialize(incidents.filter(F.col("report_by").isNotNull()))
    edges = materialize(endorsements(reports))
    incoming_weights = edges.selectExpr("target AS node", "weight")
    reporters = (
        reports.selectExpr("report_by AS node", "0L AS weight")
        .union(incoming_weights)
        .groupBy("node")
        .agg(F.sum("weight").alias("endorsements"))
    )
    return pagerank(reporters, edges).toDF("report_by", "endorsements", "trust")


def reporter_trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reporters by how often other trusted reporters later corroborate their reports."""
    history = INCIDENT_HISTORY.read(spark, data_dir)
    return rank_by_trust(current(history, "report_by", *SUBJECT_KEYS, "pub_millis"))
