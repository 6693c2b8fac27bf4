"""User-defined searches that export all matching records in the configured sort order."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.operators.joins import union_by_name
from tailback.operators.ranking import with_global_row_number
from tailback.plans.selection import (
    Fields,
    Selection,
    Settings,
    index_by_name,
    validate_choice,
    validate_settings,
)
from tailback.records import STREET_KEYS
from tailback.session import map_concurrently
from tailback.sinks.files import create_version_folder
from tailback.sources.tables import HISTORY
from tailback.workspace import unique_path

SAVED_SEARCHES = (
    {
        "name": "crawling",
        "kind": "jams",
        "where": {
            "severity": {"at_least": 4},
            "speed_kmh": {"below": 15},
            "not": {"road_type": {"equals": "1"}},
        },
        "order": {"delay_s": "descending"},
    },
    {
        "name": "blocked",
        "kind": "jams",
        "scope": "observations",
        "where": {
            "delay_s": {"below": 0},
            "observed_at": {"at_least": "2024-03-11", "below": "2024-03-25"},
        },
        "order": {"observed_at": "ascending"},
    },
    {
        "name": "notes",
        "kind": "incidents",
        "scope": "observations",
        "where": {"additional_info": {"contains": ["tow truck", "flyover"]}},
        "order": {"observed_at": "descending"},
    },
    {
        "name": "unnamed",
        "kind": "incidents",
        "where": {
            "any": [{"street": {"missing": True}}, {"street": {"equals": ""}}],
            "longitude": {"at_least": -32, "at_most": -31},
            "latitude": {"at_least": -28, "at_most": -27},
        },
        "order": {"pub_millis": "descending"},
    },
)

_DIRECTIONS = {"ascending": F.asc_nulls_last, "descending": F.desc_nulls_last}


@dataclass(frozen=True)
class Search:
    """A selection and a sort ``order``, configured as field-direction pairs in priority order."""

    selection: Selection
    order: Sequence[Column]

    @classmethod
    def from_settings(cls, settings: Settings) -> Self:
        selection = Selection.from_settings(settings)
        fields = Fields(selection.kind)
        directions = validate_settings(settings.get("order", {}), fields.types, "field")
        order = [
            _DIRECTIONS[validate_choice(direction, _DIRECTIONS, "direction")](
                fields.column(name)
            )
            for name, direction in directions.items()
        ]
        return cls(selection, order)

    def hits(self, history: DataFrame) -> DataFrame:
        """Return full matching rows with ``hit_no``. Nulls sort last; arrival order breaks ties."""
        column_names = ["observed_at", *self.selection.kind.columns]
        matches = self.selection.rows(
            history, {name: F.col(name) for name in column_names}
        )
        return with_global_row_number(matches, [*self.order, "obs_no"], "hit_no")


def run_saved_searches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[Settings] = SAVED_SEARCHES,
) -> DataFrame:
    """Run the configured searches, export the full results and return a summary row per hit.

    All settings are validated before any search starts. Each run creates a numbered folder
    under ``hits`` containing one Parquet table per search.
    """
    definitions = index_by_name(settings, "order")
    searches = {
        name: Search.from_settings(definition)
        for name, definition in definitions.items()
    }
    export_dir = create_version_folder(
        spark, f"{out_dir or unique_path(spark, 'run_saved_searches')}/hits"
    )

    def run_search(name: str) -> DataFrame:
        search = searches[name]
        path = f"{export_dir}/{name}"
        hits = search.hits(HISTORY[search.selection.kind].read(spark, data_dir))
        hits.write.parquet(path)
        exported = spark.read.schema(hits.schema).parquet(path)
        return exported.select(
            F.lit(name).alias("search_name"),
            "hit_no",
            "obs_no",
            "id",
            "observed_at",
            *STREET_KEYS,
        )

    return union_by_name(map_concurrently(spark, run_search, list(searches)))
