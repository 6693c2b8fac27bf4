"""Replay an archived table in ordered batches, processing only new rows on later runs."""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tailback.folders import Folder
from tailback.functions.numbers import count_at_most
from tailback.sources.streams import file_stream
from tailback.sources.tables import Table
from tailback.workspace import write_scratch

MIN_BATCHES = 3
# A table with n times this many rows is split into sqrt(n) batches, regardless of cluster size.
ROWS_PER_BATCH = 10_000_000
MIN_FILE_ROWS = 20_000
# Up to this many batches, one table scan per batch is cheaper than a partitioned rewrite.
MAX_RESCANS = 4


class _BatchRanges:
    """Contiguous ranges with roughly equal row counts. Larger tables get more ranges."""

    def __init__(self, df: DataFrame, order: str, min_pieces: int):
        self._rows, self._position = df, F.col(order)
        row_count = df.count()
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_batches = max(
            min_pieces, math.ceil(math.sqrt(row_count / ROWS_PER_BATCH)), 2
        )
        quantiles = [i / num_batches for i in range(1, num_batches)]
        bounds, max_value = df.agg(
            F.percentile_approx(order, quantiles, 20 * num_batches), F.max(order)
        ).first()
        self._cuts = sorted(set(bounds or []))
        self._file_rows = max(row_count // (num_batches * cores), MIN_FILE_ROWS)
        self.ends = [*(min(bound - 1, max_value) for bound in self._cuts), max_value]
        self.numbers = range(len(self._cuts) + 1 if row_count else 0)

    def select(self, index: int) -> DataFrame:
        """Return one batch, using predicates that can be pushed down to the Parquet scan."""
        df = self._rows
        if index > 0:
            df = df.filter(self._position >= self._cuts[index - 1])
        if index < len(self._cuts):
            df = df.filter(self._position < self._cuts[index])
        return df

    def writer(self) -> DataFrameWriter:
        """Return a single-pass, shuffle-free writer partitioned by batch, with a file per core."""
        bounds = F.lit(self._cuts).cast("array<bigint>")
        index = count_at_most(bounds, len(self._cuts), self._position)
        indexed_df = self._rows.withColumn(
            "piece", F.lpad(index.cast("string"), 6, "0")
        )
        return indexed_df.write.option(
            "maxRecordsPerFile", self._file_rows
        ).partitionBy("piece")


def split_into_batches(
    df: DataFrame, order: str, min_pieces: int = MIN_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into batches, keeping rows with the same ``order`` value together."""
    ranges = _BatchRanges(df, order, min_pieces)
    if len(ranges.numbers) <= MAX_RESCANS:
        return [ranges.select(index) for index in ranges.numbers]
    spark = df.sparkSession
    staged_df = spark.read.parquet(write_scratch(spark, ranges.writer()))
    return [
        staged_df.filter(F.col("piece") == index).drop("piece")
        for index in ranges.numbers
    ]


def _rows_after_batches(df: DataFrame, order: str, batch_names: list[str]) -> DataFrame:
    """Return rows after the given batches. Raise if backfilled rows would break the ordering."""
    counts, ends = zip(*(map(int, name.split("_")[1:]) for name in batch_names))
    if df.filter(F.col(order) <= max(ends)).select(order).distinct().count() > sum(
        counts
    ):
        raise ValueError(
            f"rows were added before {order} {max(ends)}; start again in a new folder"
        )
    return df.filter(F.col(order) > max(ends))


def replay(
    df: DataFrame,
    order: str,
    path: str,
    min_pieces: int = MIN_BATCHES,
    unseen: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Yield the same stream at least once, adding the next batch of rows before each yield.

    A file stream orders files by modification time, not content, so jobs that depend on arrival
    order cannot read an archive directly. Each batch is moved atomically into the stream's input
    directory under ``path``. Drain the stream after every yield; the batch is then deleted.

    When ``path`` is reused, any interrupted batch is completed first. Replay then resumes with the
    rows after all previous batches in ``order``, or with the rows selected by ``unseen`` if given.
    """
    spark = df.sparkSession
    base_dir = Folder(spark, path)
    input_dir = (base_dir / "inbox").create()
    commit_dir = (base_dir / "passed").create()
    stream = file_stream(
        spark, input_dir.path, df.schema.toNullable().toDDL(), paced=False
    )
    if uncommitted := set(input_dir.names()).difference(commit_dir.names()):
        yield stream
        for batch_name in uncommitted:
            (commit_dir / batch_name).create()
    if unseen:
        df = unseen(df)
    elif commit_dir.names():
        df = _rows_after_batches(df, order, commit_dir.names())

    ranges = _BatchRanges(df, order, min_pieces)
    run_id = uuid.uuid4().hex
    if not ranges.numbers:
        yield stream
        return
    staging_dir = base_dir / f"waiting-{run_id}"
    try:
        ranges.writer().parquet(staging_dir.path)
        staged_df = spark.read.schema(f"{order} bigint, piece int").parquet(
            staging_dir.path
        )
        counts = staged_df.groupBy("piece").agg(F.count_distinct(order)).collect()
        for index, count in sorted(counts):
            batch_name = f"{run_id}_{count}_{ranges.ends[index]}"
            (staging_dir / f"piece={index:06d}").move_to(input_dir / batch_name)
            yield stream
            (commit_dir / batch_name).create()
            (input_dir / batch_name).remove()
    finally:
        staging_dir.remove()


def _check_append_only_source(files: list[str], marker_dir: Folder) -> bool:
    """Return whether previous runs, if any, streamed this same table in place.

    The first run writes a marker with one file's path hash and modification time, which no longer
    match once the table is rewritten.
    """
    files_by_digest = {sha256(file.encode()).hexdigest(): file for file in files}
    markers = marker_dir.create().names()
    digest = markers[0].partition("-")[0] if markers else min(files_by_digest)
    if digest not in files_by_digest:
        return False
    marker = f"{digest}-{Folder(marker_dir.spark, files_by_digest[digest]).modified()}"
    if not markers:
        (marker_dir / marker).create()
    return markers in ([], [marker])


def replay_in_two_phases(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    order: str,
    path: str,
    unseen: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield part of a table, then all of it. A variant of ``replay`` for order-independent jobs.

    A multi-file table is streamed in place. A single-file or rewritten table cannot be read
    incrementally by file, so its ``unseen`` rows are replayed instead.
    """
    df = table.read(spark, data_dir)
    files = [unquote(file) for file in df.inputFiles()]
    if len(files) > 1 and _check_append_only_source(files, Folder(spark, path)):
        first_file_glob = re.sub(r"[^\w.-]", "?", min(files).rpartition("/")[2])
        yield table.stream(spark, data_dir, file_names=first_file_glob)
        yield table.stream(spark, data_dir)
    else:
        yield from replay(df, order, path, min_pieces=2, unseen=unseen)
