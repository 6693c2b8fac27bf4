"""A Parquet table with one row per key and support for upserts."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.folders import Folder
from tailback.operators.latest import latest_by
from tailback.sinks.files import write_folder_atomically


class _Part(NamedTuple):
    """A subfolder covering write numbers ``first`` through ``last``."""

    first: int
    last: int
    batch: str

    @classmethod
    def parse(cls, name: str) -> Self:
        first, last, batch_id = name.split("-", 2)
        return cls(int(first), int(last), batch_id)

    @property
    def name(self) -> str:
        return f"{self.first:09d}-{self.last:09d}-{self.batch}"


class KeyedTable:
    """A merge-on-read table, created if it does not exist.

    For each key, the row with the greatest ``order`` wins; nulls sort lowest and ties go to the
    later write. Each upsert atomically writes only its own rows to a new subfolder, so a failed
    write leaves the table unchanged. Once there are ``max_parts`` subfolders, the small recent
    ones are compacted into one. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = ("id",),
        order: Sequence[str] = (),
        max_parts: int = 24,
    ):
        self.schema = schema
        self.key = list(key)
        self.folder = Folder(spark, path).create()
        self._spark = spark
        self._columns = StructType.fromDDL(schema).names
        self._order = list(order)
        self._max_parts = max_parts
        self._written: set[_Part] = set()

    def is_empty(self) -> bool:
        parts = self._live_parts()
        return not parts or self._scan(parts).isEmpty()

    def was_written(self) -> bool:
        """Return whether the table has ever been written to, even if it is now empty."""
        return any(part.last for part in self._all_parts())

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch was written. Only the latest batch is guaranteed to be found."""
        return any(part.batch == batch_id for part in self._all_parts())

    def read(self) -> DataFrame:
        return self._merge(self._live_parts())

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert full rows, including nulls. Skip the write if ``batch_id`` is already present."""
        if batch_id and self.holds(batch_id):
            return
        if len(parts := self._live_parts()) >= self._max_parts:
            self._fold_recent(parts)
        self._add(
            latest_by(df.select(*self._columns), self.key, self._order),
            batch_id or "upsert",
        )

    def replace(self, df: DataFrame, batch_id: str = "snapshot") -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._add(df.select(*self._columns), batch_id, replacing_from=1)

    def as_sql(self, columns: Sequence[str]) -> str:
        """Return SQL that merges all upserts at query time. It does not account for ``replace``."""
        if not self._all_parts():
            # Spark SQL infers the schema from a file, so even an empty table needs one.
            write_folder_atomically(
                self._scan([]).write, self.folder, _Part(0, 0, "created").name
            )
        path_glob = f"{self.folder.uri}/[0-9]*".replace("`", "``")
        order = ", ".join([*self._order, "write_no"])
        return (
            f"SELECT winner.* FROM (SELECT max_by(struct({', '.join(columns)}), struct({order})) "
            f"AS winner FROM parquet.`{path_glob}` GROUP BY {', '.join(self.key)})"
        )

    def _all_parts(self) -> list[_Part]:
        return [_Part.parse(name) for name in self.folder.names()]

    def _live_parts(self) -> list[_Part]:
        """Return the parts that have not been superseded, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(self._all_parts(), key=lambda part: -part.last):
            if not live_parts or part.last < live_parts[0].first:
                live_parts.insert(0, part)
        return live_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        paths = [f"{self.folder.path}/{part.name}" for part in parts] or [
            self.folder.path
        ]
        return self._spark.read.schema(f"{self.schema}, write_no bigint").parquet(
            *paths
        )

    def _merge(self, parts: list[_Part]) -> DataFrame:
        df = self._scan(parts)
        if len(parts) > 1:
            df = latest_by(df, self.key, [*self._order, "write_no"])
        return df.select(*self._columns)

    def _fold_recent(self, parts: list[_Part]) -> None:
        """Compact parts, skipping old ones larger than all newer ones combined to limit rewrites."""
        sizes = [(self.folder / part.name).size() for part in parts]
        while len(parts) > 2 and sizes[0] > sum(sizes[1:]):
            parts, sizes = parts[1:], sizes[1:]
        self._add(self._merge(parts), "folded", replacing_from=parts[0].first)

    def _add(
        self, df: DataFrame, batch_id: str, replacing_from: int | None = None
    ) -> None:
        live_parts = self._live_parts()
        write_no = live_parts[-1].last + 1 if live_parts else 1
        part = _Part(replacing_from or write_no, write_no, batch_id)
        part_df = df.withColumn("write_no", F.lit(write_no).cast("bigint"))
        write_folder_atomically(part_df.write, self.folder, part.name)
        if replacing_from:
            # Retain the parts superseded by this write, as in-flight reads may still need them.
            for stale_part in self._written.difference(live_parts):
                (self.folder / stale_part.name).remove()
            self._written.intersection_update(live_parts)
        self._written.add(part)
