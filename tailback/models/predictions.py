"""Prediction jobs for individual jams and incident reports.

Each job trains on data observed before its ``cutoff`` and scores the rest. The output includes the
actual value next to the prediction so that the model can be evaluated on held-out rows.
"""

from datetime import UTC, datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.times import DAY, MINUTE, micros, micros_between
from tailback.models.supervised import ModelSpec, score
from tailback.operators.latest import current, first_values, aggregate_per_record
from tailback.sources.tables import INCIDENT_HISTORY, JAM_HISTORY
from tailback.workspace import materialize, unique_path

TRAINING_END = datetime(2024, 3, 25, tzinfo=UTC)
JAM_MEASUREMENTS = ("severity", "speed_kmh", "length_m", "delay_s", "road_type")
# Minimum reliability for a report to count as confirmed.
RELIABILITY_THRESHOLD = 8
# Linear model output is unbounded, so cap predictions to guard against outlier inputs.
MAX_FORECAST_DURATION = 365 * DAY

_EXTENT_FEATURES = {
    "length": "length_m",
    "blocked": "delay_s < 0",
    "delay_per_metre": "IF(delay_s >= 0, try_divide(delay_s, length_m), NULL)",
}

SPEED_MODEL_SPEC = ModelSpec(
    label="log1p(greatest(speed_kmh, 0))",
    numbers={**_EXTENT_FEATURES, "grade": "severity"},
    categories=["road_type"],
    estimator=lambda: DecisionTreeRegressor(
        maxDepth=8, maxBins=64, minInstancesPerNode=5, seed=1
    ),
    fallback=0,
)
SEVERITY_MODEL_SPEC = ModelSpec(
    label="severity - 1",
    numbers={
        **_EXTENT_FEATURES,
        "speed": "speed_kmh",
        "share_of_time_lost": f"{_EXTENT_FEATURES['delay_per_metre']} * speed_kmh / 3.6",
    },
    categories=["road_type"],
    estimator=lambda: RandomForestClassifier(
        numTrees=16,
        maxDepth=6,
        maxBins=64,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.7",
        seed=1,
    ),
    fallback=2,
    classes=5,
    indicators=64,
)
DURATION_MODEL_SPEC = ModelSpec(
    label="log1p(lasted_minutes)",
    numbers={
        "log_length": "log1p(greatest(length_m, 0))",
        "length_unknown": "length_m IS NULL",
        "blocked": "(delay_s < 0) IS TRUE",
    },
    categories=["road_type", "severity"],
    estimator=lambda: LinearRegression(regParam=0.01, solver="normal"),
    fallback=0,
)
# A regression leaf's mean of a binary label is its positive rate, so the output is a probability.
CONFIRMATION_MODEL_SPEC = ModelSpec(
    label="confirmed",
    numbers={
        "trust": "reliability",
        "rank": "report_rating",
        "thumbs_up": "n_thumbs_up",
    },
    categories=["incident_type", "subtype"],
    estimator=lambda: DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=30, seed=1),
    fallback=0.5,
)


def _train_and_impute(
    spec: ModelSpec,
    history: DataFrame,
    has_label: Column,
    cutoff: datetime,
    out_dir: str,
) -> DataFrame:
    """Train on the labelled current jams observed before the cutoff and score all others."""
    jams = materialize(current(history, "observed_at", *JAM_MEASUREMENTS))
    is_training = (has_label & (F.col("observed_at") < cutoff)).eqNullSafe(True)
    return score(
        jams.filter(~is_training),
        spec.train(jams.filter(is_training), f"{out_dir}/models"),
    )


def _train_and_forecast(
    spec: ModelSpec, records: DataFrame, cutoff: datetime, out_dir: str
) -> DataFrame:
    """Train on records last seen before the cutoff and score those first seen at or after it."""
    records = materialize(records)
    model_path = spec.train(
        records.filter(F.col("last_seen") < cutoff), f"{out_dir}/models"
    )
    return score(records.filter(F.col("first_seen") >= cutoff), model_path)


def impute_jam_speed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Predict speed from a jam's other measurements to impute values lost to the integer schema."""
    out_dir = out_dir or unique_path(spark, "impute_jam_speed")
    history = JAM_HISTORY.read(spark, data_dir)
    scored = _train_and_impute(
        SPEED_MODEL_SPEC, history, F.col("speed_kmh").isNotNull(), cutoff, out_dir
    )
    return scored.select(
        "id", "speed_kmh", F.expm1("prediction").alias("predicted_kmh")
    )


def classify_jam_severity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the feed's severity level from physical measurements to classify unlabelled jams."""
    out_dir = out_dir or unique_path(spark, "classify_jam_severity")
    history = JAM_HISTORY.read(spark, data_dir)
    scored = _train_and_impute(
        SEVERITY_MODEL_SPEC, history, F.col("severity").between(1, 5), cutoff, out_dir
    )
    predicted_severity = F.col("prediction").cast("bigint") + 1
    return scored.select(
        "id", "severity", predicted_severity.alias("predicted_severity")
    )


def predict_jam_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Predict from a jam's first observation how many minutes it will stay in the feed."""
    out_dir = out_dir or unique_path(spark, "predict_jam_duration")
    jams = aggregate_per_record(
        JAM_HISTORY.read(spark, data_dir), *first_values(*JAM_MEASUREMENTS)
    )
    duration = micros_between("first_seen", "last_seen") / micros(MINUTE)
    scored = _train_and_forecast(
        DURATION_MODEL_SPEC,
        jams.withColumn("lasted_minutes", duration),
        cutoff,
        out_dir,
    )
    minutes = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0)),
        F.lit(MAX_FORECAST_DURATION / MINUTE),
    )
    return scored.select("id", "lasted_minutes", minutes.alias("predicted_minutes"))


def predict_report_confirmation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Predict from an incident report's first observation its probability of being confirmed."""
    out_dir = out_dir or unique_path(spark, "predict_report_confirmation")
    reports = aggregate_per_record(
        INCIDENT_HISTORY.read(spark, data_dir),
        (F.count_if(F.col("reliability") >= RELIABILITY_THRESHOLD) > 0).alias(
            "confirmed"
        ),
        *first_values(
            "reliability", "report_rating", "n_thumbs_up", "incident_type", "subtype"
        ),
    )
    scored = _train_and_forecast(CONFIRMATION_MODEL_SPEC, reports, cutoff, out_dir)
    return scored.select("id", "confirmed", F.col("prediction").alias("probability"))
