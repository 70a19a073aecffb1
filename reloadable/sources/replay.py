"""Replay a stored dataset as a file stream to backfill or test a streaming load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reloadable.sources.datasets import STREAM_SCHEMAS, read_dataset
from reloadable.storage import DENSE_CODEC, TempPath, shared_folder
from reloadable.tables.partitions import list_partition_dirs


class Replay:
    """Splits a dataset into deliveries and moves them to a landing directory on demand.

    Rows are bucketed by a hash of their file name and row index, so duplicates are spread across
    deliveries and changes arrive out of order, as they do from the real source.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, deliveries: int):
        self._spark = spark
        self._schema = STREAM_SCHEMAS[name]
        self._root = TempPath(shared_folder(spark), "replay")
        self._waiting, self._landing = self._root / "waiting", self._root / "landing"
        position_hash = "xxhash64(_metadata.file_name, _metadata.row_index)"
        bucketed_df = read_dataset(spark, data_dir, name).withColumn(
            "delivery", F.expr(f"pmod({position_hash}, {deliveries})")
        )
        bucketed_df.write.partitionBy("delivery").parquet(
            self._waiting.uri, compression=DENSE_CODEC
        )
        self._landing.make_folder()
        self._unreleased = sorted(list_partition_dirs(self._waiting, depth=1).values())
        file_counts = (len((self._waiting / name).names()) for name in self._unreleased)
        self._files_per_delivery = max(file_counts, default=1)

    def stream(self) -> DataFrame:
        """Stream the landing directory with the declared schema, about one delivery per batch."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", self._files_per_delivery)
            .parquet(self._landing.uri)
        )

    def release(self, deliveries: int | None = None) -> None:
        """Move the next ``deliveries`` to the landing directory, or all remaining by default."""
        for name in self._unreleased[:deliveries]:
            (self._waiting / name).rename(self._landing / name)
        del self._unreleased[:deliveries]

    def close(self) -> None:
        """Remove this replay's copy of the dataset."""
        self._root.remove()
