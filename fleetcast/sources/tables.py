"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetcast.session import checkpoint_root


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def bucketed_table(spark: SparkSession, df: DataFrame, columns: Sequence[str], buckets: int,
                   name: str) -> DataFrame:
    """Write ``df`` as a new table bucketed on ``columns`` and read it back.

    The files go to a fresh folder below the shared checkpoint folder and the
    table is registered, under a fresh name, in the session catalogue, which
    is what lets readers see the bucketing.  ``df`` should already be
    hash-partitioned on ``columns`` into ``buckets`` partitions, so every
    task writes a single bucket file.  The catalogue entry goes when the
    program ends; the files are the checkpoint folder's to clean.
    """
    table = f"fleetcast_{name}_{uuid.uuid4().hex[:12]}"
    path = f"{checkpoint_root(spark)}/fleetcast/{table}"
    df.write.bucketBy(buckets, *columns).option("path", path).mode("error").saveAsTable(table)
    atexit.register(_forget, spark, table)
    return spark.table(table)


@contextmanager
def passing_table(spark: SparkSession, df: DataFrame, columns: Sequence[str], buckets: int) -> Iterator[DataFrame]:
    """As :func:`bucketed_table`, for a table that goes, with its files, when the ``with`` block ends.

    It is the only table of a database of its own below the shared checkpoint folder.
    """
    base = f"fleetcast_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {base} LOCATION '{checkpoint_root(spark)}/fleetcast/{base}'")
    try:
        df.write.bucketBy(buckets, *columns).saveAsTable(f"{base}.rows")
        yield spark.table(f"{base}.rows")
    finally:
        spark.sql(f"DROP DATABASE {base} CASCADE")


def _forget(spark: SparkSession, table: str) -> None:
    """Drop a catalogue entry made by this program, unless its session has ended."""
    if spark.sparkContext._jsc is not None:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
