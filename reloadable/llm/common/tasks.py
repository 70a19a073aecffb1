"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import reloadable

# Text processing uses tens of bytes per character. Chunks of this size fit in the CPU cache.
CHUNK_BYTES = 2**18

_ARCHIVE = "reloadable_code.zip"
_ship_lock = threading.Lock()

Columns = Mapping[str, object] | pa.Table


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce ``text`` to valid UTF-8 and replace nulls with empty strings, as tasks expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice ``texts`` into one or more chunks of about ``chunk_bytes``, never splitting a text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | Sequence],
    return_type: str,
    text: Column | str = "text",
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of sanitized ``text`` along with ``extra_cols``."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_texts(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, return_type)(sanitize_text(text), *extra_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields named columns, to the Arrow batches of each partition."""
    build_table = _make_table_builder(df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_table = _make_table_builder(df.sparkSession, schema)

    def apply(group: pa.Table) -> pa.Table:
        return build_table(func(group))

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup whose key is on both sides. Group sizes must be bounded."""
    build_table = _make_table_builder(left.sparkSession, schema)
    empty_columns = {name: [] for name in DataType.fromDDL(schema).names}

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        has_both_sides = left_group.num_rows and right_group.num_rows
        return build_table(
            func(left_group, right_group) if has_both_sides else empty_columns
        )

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all shuffle partitions, for small but expensive groups.

    Without an explicit partition count, AQE would coalesce them into a few tasks based on size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, like ``--py-files``.

    Spark serves the archive to every executor, including replacements for lost ones. It is kept out
    of shared storage, where a retention policy could delete it while the application is running.
    """
    package_dir = Path(reloadable.__file__).parent
    archive_path = Path(SparkFiles.getRootDirectory(), "packaged", _ARCHIVE)
    with _ship_lock:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def _make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.table(
        [columns[name] for name in arrow_schema.names], arrow_schema
    )
