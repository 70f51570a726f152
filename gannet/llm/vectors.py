"""Vector tables, and queries met with them block by block.

A search compares a set of query vectors with every row.  Both sides are cut
into blocks of bounded size, and each task gets one block of queries and one of
rows, so no task holds a whole table, whatever its size or its most frequent
label, and a lost task repeats only its own block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gannet.llm.common import stored

# Mean number of rows and of queries in one task.
ROW_BLOCK = 8192
QUERY_BLOCK = 8192


def complete_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id, *columns, vector`` of the rows that can take part in a search, one per id.

    Rows without an id, without one of ``columns``, without a vector or with a
    missing or non-finite component are left out.  Of rows that share an id the
    smallest counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    row = [*columns, F.col("vector").cast("array<double>").alias("vector")]
    known = vectors.where(finite).dropna(subset=["vec_id", *columns])
    return (known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(*row)).alias("row"))
            .select("vec_id", "row.*"))


def in_blocks(queries: DataFrame, rows: DataFrame, group: Column) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``_group, _query_block, _row_block``, so that each query meets each row of its group once.

    Both need a unique ``vec_id``.  A query is repeated for every block of rows
    of its group and a row for every block of queries; groups found on one side
    only are left out.
    """
    queries, rows = queries.withColumn("_group", group), rows.withColumn("_group", group)
    # The numbers of blocks are written first, so that Spark knows the size of this table when it joins it.
    blocks = stored(_block_count(queries, QUERY_BLOCK, "_query_blocks")
                    .join(_block_count(rows, ROW_BLOCK, "_row_blocks"), "_group"), "vector-blocks")

    def dealt(df: DataFrame, mine: str, other: str) -> DataFrame:
        return (df.join(blocks, "_group")
                .withColumn(f"{mine}_block", F.pmod(F.xxhash64("vec_id"), f"{mine}_blocks").cast("int"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .drop("_query_blocks", "_row_blocks"))

    return dealt(queries, "_query", "_row"), dealt(rows, "_row", "_query")


def _block_count(df: DataFrame, size: int, name: str) -> DataFrame:
    return df.groupBy("_group").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))


def compare_blocks(queries: DataFrame, rows: DataFrame, group: Column, compare, schema: str) -> DataFrame:
    """``compare(query block, row block)``, two Arrow tables, for every pair of blocks that have to meet."""
    keys = ["_group", "_query_block", "_row_block"]
    left, right = in_blocks(queries, rows, group)
    # New column identities: both sides come from one table.
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def best_rows(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each key with their ``rank`` from 1, ties to the smaller ``vec_id``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """One row per vector; all matrices have the width of the longest vector, with zeros after shorter ones."""
    lists = [column.combine_chunks() for column in columns]
    lengths = [column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for column in lists]
    width = max([1, *(int(n.max()) for n in lengths if len(n))])
    out = []
    for column, length in zip(lists, lengths):
        matrix = np.zeros((len(length), width))
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        out.append(matrix)
    return out


class Best:
    """The ``k`` highest scores in each of ``n`` slots, ties to the smaller row id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.slot, self.score, self.vec_id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        # The lowest score that can still enter a slot.
        self.floor = np.full(n, -np.inf)

    def add(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        slot, score, vec_id = (np.concatenate(pair) for pair in (
            (self.slot, slot), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, slot))
        rank = np.arange(len(order)) - np.searchsorted(slot[order], slot[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.slot, self.score, self.vec_id = slot[order], score[order], vec_id[order]
        full = rank == self.k - 1
        self.floor[self.slot[full]] = self.score[full]
