"""Apply vectorized Arrow functions to bounded-size chunks of each partition."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHUNK_ROWS_SETTING = "spark.tailback.chunkRows"
CHUNK_ROWS = 2_000_000


def get_max_chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a task processes in memory at once."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(CHUNK_ROWS)))


def map_chunks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``func`` to consecutive chunks of rows that fit in a task's memory.

    ``func`` must return a valid result regardless of where the chunk boundaries fall.
    """
    chunk_size = get_max_chunk_rows(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= chunk_size:
                yield from func(buffer.slice(0, chunk_size)).to_batches()
                buffer = buffer.slice(chunk_size)
        if buffer:
            yield from func(buffer).to_batches()

    return df.mapInArrow(process_partition, schema)
