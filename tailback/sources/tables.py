"""Traffic tables, stored as ``<table>.parquet`` files or directories in one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailback.folders import Folder
from tailback.records import INCIDENT, JAM, KINDS
from tailback.sources.streams import file_stream


@dataclass(frozen=True)
class Table:
    """An input table with a declared schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")
        # History tables written by the consumer are partitioned by batch.
        return df.drop("batch")

    def stream(
        self, spark: SparkSession, data_dir: str, file_names: str = "*"
    ) -> DataFrame:
        """Stream the table's files in place, with no ordering guarantee."""
        if not Folder(spark, f"{data_dir}/{self.name}.parquet").exists():
            raise FileNotFoundError(f"there is no table {self.name} in {data_dir}")
        # The file stream source rejects a single file path but accepts a glob pattern.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return file_stream(spark, pattern, self.schema, file_names=file_names)


REGIONS = Table("feed_regions", "entry_no bigint, region_name string, url string")
SNAPSHOTS = Table(
    "feed_snapshots",
    "snapshot_id bigint, url string, fetched_at timestamp, body string",
)
MESSAGES = Table(
    "topic_messages",
    "msg_offset bigint, topic string, msg_partition bigint, produced_at timestamp, "
    "msg_key binary, msg_value binary",
)
HISTORY = {
    kind: Table(
        f"{kind.name}_history", f"obs_no bigint, observed_at timestamp, {kind.schema}"
    )
    for kind in KINDS
}
STORED = {kind: Table(f"stored_{kind.topic}", kind.stored_schema) for kind in KINDS}

INCIDENT_HISTORY = HISTORY[INCIDENT]
JAM_HISTORY = HISTORY[JAM]
