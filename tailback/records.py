"""Incident and jam schemas, with field name mappings for the feed, messages and tables."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AXES = ("longitude", "latitude")
POINT = "struct<longitude:double,latitude:double>"
FEED_POINT = "struct<x:double,y:double>"
STORED_POINT = "map<string,double>"


class Field(NamedTuple):
    column: str
    sql_type: str
    message_name: str
    feed_name: str


@dataclass(frozen=True)
class RecordKind:
    """The schema and ingestion settings specific to incidents or jams."""

    name: str
    topic: str
    feed_array: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """All column names except ``id``."""
        return [name for name in self.columns if name != "id"]

    @property
    def flat_columns(self) -> list[str]:
        """The column names, with ``coords`` flattened into longitude and latitude."""
        return [
            flat
            for name in self.columns
            for flat in (AXES if name == "coords" else [name])
        ]

    @property
    def schema(self) -> str:
        """The DDL schema of the record columns in the history table."""
        return ", ".join(f"{field.column} {field.sql_type}" for field in self.fields)

    @property
    def flat_schema(self) -> str:
        return self.schema.replace(
            f"coords {POINT}", "longitude double, latitude double"
        )

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the record columns in the keyed table."""
        return self.schema.replace(POINT, STORED_POINT)

    @property
    def message_schema(self) -> str:
        return ", ".join(
            f"{field.message_name} {field.sql_type}" for field in self.fields
        )

    @property
    def feed_schema(self) -> str:
        ddl = ", ".join(f"{field.feed_name} {field.sql_type}" for field in self.fields)
        return ddl.replace(POINT, FEED_POINT)

    def with_type(self, column: str, sql_type: str) -> "RecordKind":
        """Return a copy of this kind with one field's SQL type overridden."""
        fields = tuple(
            field._replace(sql_type=sql_type) if field.column == column else field
            for field in self.fields
        )
        return replace(self, fields=fields)


# Wire format mappings: table column, SQL type, message field name, feed field name.
INCIDENT = RecordKind(
    name="incident",
    topic="incidents",
    feed_array="alerts",
    fields=(
        Field("id", "string", "id", "id"),
        Field("report_by", "string", "reportBy", "reportBy"),
        Field("n_thumbs_up", "bigint", "nThumbsUp", "nThumbsUp"),
        Field("country", "string", "country", "country"),
        Field("city", "string", "city", "city"),
        Field("incident_type", "string", "type", "type"),
        Field("subtype", "string", "subtype", "subtype"),
        Field("street", "string", "street", "street"),
        Field("report_rating", "bigint", "reportRating", "reportRating"),
        Field("reliability", "bigint", "reliability", "reliability"),
        Field("coords", POINT, "location", "location"),
        Field("pub_millis", "bigint", "timestamp", "pubMillis"),
        Field("additional_info", "string", "additional_info", "additionalInfo"),
    ),
)
JAM = RecordKind(
    name="jam",
    topic="jams",
    feed_array="jams",
    fields=(
        Field("id", "string", "id", "id"),
        Field("severity", "bigint", "severity", "severity"),
        Field("country", "string", "country", "country"),
        Field("city", "string", "city", "city"),
        Field("speed_kmh", "bigint", "speedKMH", "speedKMH"),
        Field("length_m", "bigint", "length", "length"),
        Field("road_type", "string", "roadType", "roadType"),
        Field("delay_s", "bigint", "delay", "delay"),
        Field("street", "string", "street", "street"),
        Field("pub_millis", "bigint", "timestamp", "pubMillis"),
        Field("update_millis", "bigint", "updateMillis", "updateMillis"),
    ),
)
# The tables store integer speeds and null for other values; this variant preserves decimals.
DECIMAL_SPEED_JAM = JAM.with_type("speed_kmh", "double")

KINDS = (INCIDENT, JAM)
TOPICS = tuple(kind.topic for kind in KINDS)

# Street names are not unique across cities, so streets need a composite key.
STREET_KEYS = ("city", "street")
ACCIDENT = "ACCIDENT"
# The minimum severity, on the feed's scale of 1 to 5, at which a jam counts as severe.
SEVERE_THRESHOLD = 4


def flatten_coords(df: DataFrame) -> DataFrame:
    """Replace the ``coords`` struct or map with longitude and latitude columns."""
    axes = [F.col("coords")[axis].alias(axis) for axis in AXES]
    return df.select(
        *(
            column
            for name in df.columns
            for column in (axes if name == "coords" else [name])
        )
    )


def coords_to_map(df: DataFrame) -> DataFrame:
    """Convert the ``coords`` column, if present, to the map type used by the keyed table."""
    if "coords" not in df.columns:
        return df
    coords = F.col("coords")
    entries = [expr for axis in AXES for expr in (F.lit(axis), coords[axis])]
    return df.withColumn("coords", F.when(coords.isNotNull(), F.create_map(*entries)))
