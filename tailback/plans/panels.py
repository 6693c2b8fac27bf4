"""User-defined dashboard panels, each with a record selection, groups and one measure.

Each entry in ``groups`` names a ``field``. ``every`` buckets its values: numbers by a width, and
timestamps by UTC ``hour``, ``day``, ``week`` or ``month``. ``top`` keeps the N most frequent
values and merges the rest into an "other" group. ``measure`` is ``count``, or one of ``sum``,
``mean``, ``min``, ``max`` and ``distinct``, applied to the field named by ``of``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.times import (
    HOUR,
    hour_of_day,
    publication_slot,
    slot_number,
    utc_date,
)
from tailback.operators.joins import union_by_name
from tailback.plans.selection import (
    NUMBER_TYPES,
    Fields,
    Selection,
    Settings,
    SettingsError,
    index_by_name,
    validate_choice,
    validate_settings,
    ensure_list,
)
from tailback.sources.tables import HISTORY
from tailback.workspace import materialize

STANDARD_PANELS = (
    {
        "name": "delays",
        "kind": "jams",
        "scope": "observations",
        "where": {"delay_s": {"at_least": 0}},
        "groups": [
            {"field": "observed_at", "every": "day"},
            {"field": "city", "top": 5},
        ],
        "measure": "mean",
        "of": "delay_s",
    },
    {
        "name": "speeds",
        "kind": "jams",
        "groups": [{"field": "speed_kmh", "every": 10}, {"field": "road_type"}],
        "measure": "sum",
        "of": "length_m",
    },
    {
        "name": "reporters",
        "kind": "incidents",
        "groups": [{"field": "country"}, {"field": "incident_type"}],
        "measure": "distinct",
        "of": "report_by",
    },
)

# The top-N values are broadcast, so N is capped.
MAX_TOP = 10_000
# Aggregate expressions over rows weighted by ``records``, the count sharing the same ``value``.
_MEASURES = {
    "count": "sum(records)",
    "sum": "sum(double(value) * records)",
    "mean": "sum(double(value) * records) / sum(records) FILTER (WHERE value IS NOT NULL)",
    "min": "min(value)",
    "max": "max(value)",
    "distinct": "count(DISTINCT value)",
}


def _time_bucket(fields: Fields, name: str, period: str) -> Column:
    """Truncate a timestamp or epoch-millisecond field to its period's first UTC date or hour."""
    is_millis = name.endswith("_millis")
    timestamp = (
        publication_slot(F.col(name), HOUR)
        if is_millis
        else fields.column(name, "timestamp")
    )
    if validate_choice(period, ["hour", "day", "week", "month"], "period") == "hour":
        hour_suffix = F.format_string(
            " %02d:00", hour_of_day(slot_number(timestamp, HOUR))
        )
        return F.concat(utc_date(timestamp).cast("string"), hour_suffix)
    return (
        utc_date(timestamp) if period == "day" else F.trunc(utc_date(timestamp), period)
    )


def _number_bucket(fields: Fields, name: str, width: object) -> Column:
    """Floor a numeric field to a multiple of ``width``, using decimals to keep labels exact."""
    if type(width) not in (int, float) or not 0 < width < math.inf:
        raise SettingsError(f"{width!r} is not a positive width")
    step = Decimal(str(width))
    decimal_type = (
        "decimal(20,0)" if fields.types[name] == "bigint" else "decimal(36,16)"
    )
    value = fields.column(name, *NUMBER_TYPES).try_cast(decimal_type)
    scale = max(-step.as_tuple().exponent, 0)
    return (value - F.pmod(value, F.lit(step))).cast(f"decimal(38,{scale})")


class Group(NamedTuple):
    """A grouping expression with an optional top-N limit on its values."""

    value: Column
    top: int | None

    @classmethod
    def from_settings(cls, settings: object, fields: Fields) -> Self:
        group = validate_settings(settings, ["field", "every", "top"])
        name = fields.check(group.get("field"))
        bucket_size = group.get("every")
        top_n = group.get("top")
        if top_n is not None and (type(top_n) is not int or not 0 < top_n <= MAX_TOP):
            raise SettingsError(
                f"top takes a whole number from 1 to {MAX_TOP}, not {top_n!r}"
            )
        if bucket_size is None:
            return cls(fields.column(name), top_n)
        bucket_fn = _time_bucket if isinstance(bucket_size, str) else _number_bucket
        return cls(bucket_fn(fields, name, bucket_size), top_n)


def _collapse_long_tail(counts: DataFrame, name: str, top_n: int) -> DataFrame:
    """Keep a column's ``top_n`` most frequent values and null the rest; ties favour lower values."""
    top_values = (
        counts.filter(F.col(name).isNotNull())
        .groupBy(F.col(name).alias("leader"))
        .agg(F.sum("records").alias("total"))
        .orderBy(F.desc("total"), "leader")
        .limit(top_n)
        .select("leader")
    )
    top_value = F.col("leader")
    return (
        counts.join(F.broadcast(top_values), F.col(name) == top_value, "left")
        .withColumns(
            {name: top_value, "is_other": F.col("is_other") | top_value.isNull()}
        )
        .drop("leader")
    )


@dataclass(frozen=True)
class Panel:
    """One table or chart of a dashboard."""

    selection: Selection
    groups: dict[str, Group]
    measure: str
    value: Column

    @classmethod
    def from_settings(cls, settings: Settings) -> Self:
        selection = Selection.from_settings(settings)
        fields = Fields(selection.kind)
        groups = {
            f"group_{index}": Group.from_settings(group, fields)
            for index, group in enumerate(
                ensure_list(settings.get("groups", [])), start=1
            )
        }
        measure = validate_choice(
            settings.get("measure", "count"), _MEASURES, "measure"
        )
        if measure == "count":
            if "of" in settings:
                raise SettingsError("count counts records and is not taken of a field")
            return cls(selection, groups, measure, F.lit(1))
        allowed_types = () if measure == "distinct" else NUMBER_TYPES
        return cls(
            selection,
            groups,
            measure,
            fields.column(settings.get("of"), *allowed_types),
        )

    def compute(self, history: DataFrame) -> DataFrame:
        """Return each non-empty group's string keys, ``is_other``, ``records`` and ``measure``.

        Null keys form their own group unless merged into "other". Measures ignore nulls and
        default to 0 when there are no values.
        """
        columns = {name: group.value for name, group in self.groups.items()} | {
            "value": self.value
        }
        counts = self.selection.rows(history, columns).withColumn("records", F.lit(1))
        top_limits = {
            name: group.top for name, group in self.groups.items() if group.top
        }
        if top_limits:
            # The top values and the result both come from these counts, so the scan runs once.
            counts = materialize(
                counts.groupBy(*columns).agg(F.count("*").alias("records"))
            )
        counts = counts.withColumn("is_other", F.lit(False))
        for name, top_n in top_limits.items():
            counts = _collapse_long_tail(counts, name, top_n)
        measure = F.coalesce(F.expr(_MEASURES[self.measure]).cast("double"), F.lit(0.0))
        return (
            counts.groupBy(*self.groups, "is_other")
            .agg(F.sum("records").alias("records"), measure.alias("measure"))
            .withColumns({name: F.col(name).cast("string") for name in self.groups})
        )


def run_dashboard_panels(
    spark: SparkSession, data_dir: str, settings: Sequence[Settings] = STANDARD_PANELS
) -> DataFrame:
    """Compute the dashboard panels defined in ``settings``, one row per panel and group."""
    definitions = index_by_name(settings, "groups", "measure", "of")
    panels = {
        name: Panel.from_settings(definition)
        for name, definition in definitions.items()
    }
    results = union_by_name(
        panel.compute(HISTORY[panel.selection.kind].read(spark, data_dir)).withColumn(
            "panel", F.lit(name)
        )
        for name, panel in panels.items()
    )
    groups = max((panel.groups for panel in panels.values()), key=len)
    return results.select("panel", *groups, "is_other", "records", "measure")
