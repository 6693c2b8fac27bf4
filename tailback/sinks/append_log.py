"""An append-only table with idempotent batch writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback.folders import Folder
from tailback.sinks.files import write_folder_atomically
from tailback.sources.streams import file_stream


class AppendLog:
    """A plain Parquet table with one subfolder per batch, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self.folder = Folder(spark, path).create()
        self._written: set[str] = set()
        self.columns = StructType.fromDDL(schema).names

    def holds(self, batch_id: str) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Append the rows, unless a batch with this id already exists."""
        if not self.holds(batch_id):
            write_folder_atomically(
                df.select(*self.columns).write, self.folder, f"batch={batch_id}"
            )
            self._written.add(batch_id)

    def discard(self, batch_id: str) -> None:
        """Delete a batch only if this instance wrote it."""
        if batch_id in self._written:
            self._written.remove(batch_id)
            (self.folder / f"batch={batch_id}").remove()

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def stream(self, paced: bool = True) -> DataFrame:
        """Stream each row once, including rows from batches appended later."""
        return file_stream(self._spark, self.folder.path, self._schema, paced)
