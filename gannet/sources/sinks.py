"""Writers: header CSV, Parquet and label-partitioned sample folders.

Writers never replace existing data: a path that already exists is an error,
so a job cannot delete output it did not make.  Give each run a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from gannet.session import fresh_path, work_root


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Header CSV at the new path ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files concatenate in order without funnelling all rows through one task.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Columnar copy at the new path ``path``; Zstandard also shrinks ids of random digits, which Snappy leaves as they are."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_samples(df: DataFrame, path: str, label: str = "label") -> None:
    """Store samples in one folder per label."""
    write_parquet(df, path, partition_by=[label])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back (cuts lineage; survives lost executors)."""
    spark = df.sparkSession
    path = fresh_path(work_root(spark), name)
    write_parquet(df, path)
    return spark.read.parquet(path)
