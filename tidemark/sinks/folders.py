"""Parquet directory sinks that write each batch exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.storage import FileSystem, create_empty_df


@dataclass(frozen=True)
class Output:
    """An output dataset: a named directory under the job's output location, and its schema."""

    name: str
    schema: str

    def path(self, location: str) -> str:
        return f"{location}/{self.name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to their declared types."""
        casts = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in StructType.fromDDL(self.schema)
        ]
        return df.selectExpr(*casts)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read all rows written so far."""
        path = self.path(location)
        if not FileSystem(spark, path).exists(path):
            return create_empty_df(spark, self.schema)
        return self.conform(spark.read.schema(self.schema).parquet(path))


class BatchFolderSink:
    """A sink that writes one ``batch=N`` partition per batch, readable by any Parquet reader.

    Writes are atomic and idempotent: each batch is written to a hidden staging path and then
    renamed, and existing batches are skipped. Like Spark's own streaming checkpoints, this
    requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark, path)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self._files.exists(self.batch_path(batch_id))

    def batches(self) -> list[int]:
        batch_paths = self._files.glob(f"{self.path}/batch=*")
        return sorted(int(path.rpartition("=")[2]) for path in batch_paths)

    def read(self, batch_id: int, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self.batch_path(batch_id))

    def create(self) -> None:
        self._files.make_folder(self.path)

    def publish(self, batch_id: int, df: DataFrame, subfolder: str = "") -> None:
        """Write ``df`` as batch ``batch_id``, unless an earlier attempt already committed it."""
        if self.has(batch_id):
            return
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        self._files.create(
            self.batch_path(batch_id),
            lambda staging_path: writer.parquet(f"{staging_path}/{subfolder}"),
        )

    def retire(self, batch_id: int) -> None:
        """Delete a superseded batch if this instance wrote it. Batches from other runs are kept."""
        self._files.discard(self.batch_path(batch_id))
