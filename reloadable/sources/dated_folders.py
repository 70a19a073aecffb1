"""Date-partitioned JSON Lines files for consumers without a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reloadable.functions.dates import parse_load_date
from reloadable.functions.sql import quoted
from reloadable.storage import pinned
from reloadable.tables.layout import (
    rebalance_by_partition,
    validate_partition_values,
    require_same_columns,
)


class DatedFolders:
    """A dataset with the given DDL ``schema``, stored under ``root/<date_column>=<date>/``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, date_column: str):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema)
        self._date_column = date_column

    def read(self) -> DataFrame:
        """Read all partitions, failing on malformed lines. The schema keeps dates as strings."""
        reader = self._spark.read.schema(self._schema).option("mode", "FAILFAST")
        return reader.json(self._root).selectExpr(*quoted(self._schema.names))

    def write(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        self._writer(rebalance_by_partition(df, [self._date_column])).json(self._root)

    def replace_date(self, load_date: str, df: DataFrame) -> None:
        """Overwrite one date partition with ``df``, which must not include the date column."""
        parse_load_date(load_date)
        with pinned(
            df.select("*", F.lit(load_date).alias(self._date_column))
        ) as dated_df:
            self._writer(dated_df).json(self._root)
            if dated_df.isEmpty():
                partition_path = f"{self._root}/{self._date_column}={load_date}"
                df.limit(0).write.mode("overwrite").json(partition_path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a dynamic overwrite writer, which commits a partition only once fully written."""
        require_same_columns(
            df.schema, self._schema, f"the batch does not fit {self._root}"
        )
        return (
            validate_partition_values(df, [self._date_column])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self._date_column)
        )
