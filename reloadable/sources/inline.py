"""Small DataFrames defined inline, such as adjustments, progress records and run reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_inline_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples in DDL ``schema`` order or dicts keyed by column name.

    Rows are transferred via Arrow and embedded in the plan, so reading them needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
