"""DataFrame helpers for handling arbitrary passthrough columns and batching small groups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GATHERED_ROWS = 65_536


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each struct field, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def with_lookup_fields(
    df: DataFrame, key: Column, table: DataFrame, fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join the lookup ``table`` on ``key`` and add columns derived from the matching row.

    ``fields`` receives that row as a struct, or null if there is no match. The struct it returns
    is expanded into columns by ``with_struct_fields``.
    """
    join_key = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    values = F.struct(*table.drop("key").columns)
    lookup_df = table.select(F.col("key").alias(join_key), values.alias(match_col))
    joined_df = df.withColumn(join_key, key).join(lookup_df, join_key, "left")
    return with_struct_fields(joined_df, fields(F.col(match_col))).drop(
        join_key, match_col
    )


def map_group_batches(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of small groups sorted by a bigint key, never splitting a group."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= GATHERED_ROWS:
                table = pa.Table.from_batches(buffer).combine_chunks()
                keys = table[key].to_numpy()
                if last_group_start := int(np.searchsorted(keys, keys[-1])):
                    yield from func(table[:last_group_start]).to_batches()
                    buffer = table[last_group_start:].to_batches()
        if buffer:
            yield from func(pa.Table.from_batches(buffer).combine_chunks()).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
