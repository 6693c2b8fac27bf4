"""Parse feed snapshots: saved JSON responses with optional arrays of alerts and jams.

All transformations are row-wise, so they support both batch and streaming and never shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.json import (
    is_blank,
    nullify_non_objects,
    parse_object,
    read_members,
    quote_lossy_numbers,
)
from tailback.operators.evaluation import with_column_evaluated_once
from tailback.records import KINDS, RecordKind

OK, EMPTY, MALFORMED = "ok", "empty", "malformed"


def open_snapshots(
    snapshots: DataFrame, kinds: Sequence[RecordKind] = KINDS
) -> DataFrame:
    """Parse each snapshot, adding ``status`` and a column of JSON records for each feed array.

    Non-object elements become null, which preserves array positions. Records remain JSON strings
    at this stage so that one bad record cannot affect the others.
    """
    body, document = F.col("body"), F.col("_document")
    array_names = [kind.feed_array for kind in kinds]
    schema = ", ".join(f"{name} array<string>" for name in array_names)
    status = (
        F.when(document.isNotNull(), OK)
        .when(is_blank(body), EMPTY)
        .otherwise(MALFORMED)
    )
    arrays = {
        name: nullify_non_objects(document[name], body, name) for name in array_names
    }
    parsed = with_column_evaluated_once(
        snapshots, "_document", parse_object(body, schema)
    )
    return parsed.withColumns({"status": status, **arrays}).drop("_document")


def record_count(kind: RecordKind) -> Column:
    """Count the records of one kind in a parsed snapshot; null if it is empty or malformed."""
    num_records = F.coalesce(F.array_size(F.array_compact(kind.feed_array)), F.lit(0))
    return F.when(F.col("status") == OK, num_records.cast("bigint"))


def explode_records(
    parsed_snapshots: DataFrame, kinds: Sequence[RecordKind], *columns: str
) -> DataFrame:
    """Explode to one row per record: ``columns``, ``kind``, ``item_index`` and JSON ``record``."""
    arrays = [
        F.struct(F.lit(kind.name).alias("kind"), F.col(kind.feed_array).alias("items"))
        for kind in kinds
    ]
    return (
        parsed_snapshots.select(*columns, F.inline(F.array(*arrays)))
        .select(*columns, "kind", F.posexplode("items").alias("item_index", "record"))
        .filter(F.col("record").isNotNull())
    )


def extract_typed_records(snapshots: DataFrame, kind: RecordKind) -> DataFrame:
    """Extract records of one kind in the table schema, with snapshot id, index and fetch time."""
    body = quote_lossy_numbers(F.col("body"), kind.feed_schema)
    parsed_snapshots = open_snapshots(snapshots.withColumn("body", body), [kind])
    records = explode_records(parsed_snapshots, [kind], "snapshot_id", "fetched_at")
    typed = read_members(F.col("record"), kind.feed_schema).cast(
        f"struct<{kind.schema}>"
    )
    return records.withColumn("typed", typed).select(
        "snapshot_id", "item_index", "fetched_at", "typed.*"
    )
