"""Select the records for a user's search or panel from JSON-like settings.

``kind`` is ``incidents`` or ``jams``. ``scope`` is ``current`` (each record's latest observation by
arrival order) or ``observations`` (all observations). ``where`` maps fields to predicates that are
combined with AND, and may nest further conditions under ``any``, ``all`` and ``not``::

    {"severity": {"at_least": 4}, "not": {"road_type": {"one_of": ["1", "2"]}}}

Comparisons with null are false, so ``not`` matches nulls. Times are ISO 8601, UTC by default.
"""

import operator
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.compare import all_of, any_of
from tailback.operators.latest import current, observations
from tailback.records import AXES, KINDS, RecordKind

Settings = Mapping[str, Any]

NUMBER_TYPES = ("bigint", "double")
_COMPARISONS = {
    "equals": operator.eq,
    "below": operator.lt,
    "at_most": operator.le,
    "at_least": operator.ge,
    "above": operator.gt,
}
_FILTER_OPERATORS = (*_COMPARISONS, "one_of", "contains", "missing")
_VALUE_TYPES = {
    "string": [str],
    "timestamp": [str],
    "bigint": [int, float],
    "double": [int, float],
}


class SettingsError(ValueError):
    """Raised when the settings of a search or panel are invalid."""


def validate_choice(name: object, choices: Collection[str], label: str) -> str:
    """Validate that ``name`` is one of ``choices`` and return it."""
    if not isinstance(name, str) or name not in choices:
        raise SettingsError(
            f"unknown {label} {name!r}; choose from {', '.join(choices)}"
        )
    return name


def validate_settings(
    settings: object, allowed: Collection[str], label: str = "setting"
) -> Settings:
    """Validate that ``settings`` is a mapping with only allowed keys and return a copy."""
    if not isinstance(settings, Mapping):
        raise SettingsError(f"expected an object with {label}s, not {settings!r}")
    return {
        validate_choice(name, allowed, label): value for name, value in settings.items()
    }


def ensure_list(value: object) -> list:
    """Convert a list or tuple to a list, and wrap any other value in a single-element list."""
    return list(value) if isinstance(value, list | tuple) else [value]


def index_by_name(
    definitions: Sequence[Settings], *extra_keys: str
) -> dict[str, Settings]:
    """Definitions under their distinct names. Each has a selection and the ``extra`` settings."""
    by_name = {}
    for definition in ensure_list(definitions):
        name = validate_settings(
            definition, ["name", "kind", "scope", "where", *extra_keys]
        ).get("name")
        if (
            not isinstance(name, str)
            or not re.fullmatch(r"[^\W_][\w -]*", name)
            or name in by_name
        ):
            raise SettingsError(
                f"{name!r} is not a distinct name made of letters and digits"
            )
        by_name[name] = definition
    if not by_name:
        raise SettingsError("the settings define nothing")
    return by_name


class Fields:
    """The history fields that settings can reference for one record kind."""

    def __init__(self, kind: RecordKind):
        self.types = {"obs_no": "bigint", "observed_at": "timestamp"}
        self.types |= {field.column: field.sql_type for field in kind.fields}
        if self.types.pop("coords", None):
            self.types |= dict.fromkeys(AXES, "double")

    def check(self, name: object, *types: str) -> str:
        """Validate a field name and return it. If ``types`` are given, the field must match one."""
        field = validate_choice(name, self.types, "field")
        if types and self.types[field] not in types:
            raise SettingsError(
                f"{field} is a {self.types[field]}, not a {' or '.join(types)}"
            )
        return field

    def column(self, name: object, *types: str) -> Column:
        field = self.check(name, *types)
        return F.col(f"coords.{field}" if field in AXES else field)

    def condition(self, where: object) -> Column:
        """Build a filter expression from a ``where`` setting."""
        conditions = []
        for name, clause in validate_settings(
            where, [*self.types, "any", "all", "not"], "field"
        ).items():
            if name == "not":
                conditions.append(~self.condition(clause).eqNullSafe(True))
            elif name in ("any", "all"):
                combine = any_of if name == "any" else all_of
                conditions.append(combine(map(self.condition, ensure_list(clause))))
            else:
                predicates = validate_settings(clause, _FILTER_OPERATORS, "test")
                conditions.extend(
                    self._test(name, op, value) for op, value in predicates.items()
                )
        return all_of(conditions)

    def _test(self, field: str, op: str, value: object) -> Column:
        column = self.column(field)
        if op in _COMPARISONS:
            return _COMPARISONS[op](column, self._literal(field, value))
        if op == "missing":
            if not isinstance(value, bool):
                raise SettingsError(f"missing takes true or false, not {value!r}")
            return column.isNull() if value else column.isNotNull()
        values = [self._literal(field, item) for item in ensure_list(value)]
        if op == "one_of":
            return column.isin(values)
        text = F.lower(self.column(field, "string"))
        return any_of(text.contains(F.lower(substring)) for substring in values)

    def _literal(self, field: str, value: Any) -> Column:
        if type(value) not in _VALUE_TYPES[self.types[field]]:
            raise SettingsError(
                f"{field} is a {self.types[field]}, which {value!r} is not"
            )
        if self.types[field] != "timestamp":
            return F.lit(value)
        try:
            timestamp = datetime.fromisoformat(value)
        except ValueError as error:
            raise SettingsError(f"{value!r} is not an ISO 8601 date or time") from error
        return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


@dataclass(frozen=True)
class Selection:
    """The current records or all observations of one kind, with an optional filter."""

    kind: RecordKind
    only_current: bool
    condition: Column | None

    @classmethod
    def from_settings(cls, settings: Settings) -> Self:
        kinds = {kind.topic: kind for kind in KINDS}
        kind = kinds[validate_choice(settings.get("kind"), kinds, "kind")]
        scope = validate_choice(
            settings.get("scope", "current"), ["current", "observations"], "scope"
        )
        where = settings.get("where")
        return cls(
            kind, scope == "current", Fields(kind).condition(where) if where else None
        )

    def rows(self, history: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Return ``obs_no`` and the given columns for the selected rows, deduplicated.

        The filter is pushed down to the scan. For non-matching rows, only ``id`` and ``obs_no``
        are read, to drop matches superseded by a later observation.
        """
        matches = history if self.condition is None else history.filter(self.condition)
        matches = matches.withColumns(dict(columns))
        if not self.only_current:
            return observations(matches, *columns)
        latest = current(matches, *(name for name in columns if name != "id"))
        if self.condition is not None:
            last_arrivals = history.groupBy("id").agg(
                F.max("obs_no").alias("last_arrival")
            )
            # An equality would become a second join key, and both sides would be shuffled again.
            latest = latest.join(last_arrivals, "id").filter("obs_no >= last_arrival")
        return latest.select("obs_no", *columns)
