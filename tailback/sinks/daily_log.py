"""An append-only table partitioned by day, for reading a few days at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.folders import Folder
from tailback.sinks.files import overwrite_partitions


class DailyLog:
    """A table partitioned by day number. Reads list and open only the requested partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path).create()

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Write rows partitioned by ``day``. A retried batch overwrites its own files."""
        columns = StructType.fromDDL(self._schema).names
        batch_df = df.select(*columns, "day", F.lit(batch_id).alias("batch"))
        overwrite_partitions(batch_df, self._folder.path, "day", "batch")

    def read(self, days_df: DataFrame) -> DataFrame:
        """Read the partitions for the ``day`` values in ``days_df``."""
        days = days_df.select("day").distinct().collect()
        folders = (self._folder / f"day={day}" for (day,) in days)
        if paths := [folder.path for folder in folders if folder.exists()]:
            return self._spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return self._spark.createDataFrame([], self._schema).limit(0)
