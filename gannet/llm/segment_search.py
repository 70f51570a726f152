"""Exact top-k search that rules rows out by the statistics of segments.

Cut two vectors into segments of equal length n.  With the mean m and the
deviation s of each segment, the squared distance of the vectors is at least
the sum of n * ((m - m')^2 + (s - s')^2), and the finer the segments, the
closer this bound.  A search starts with few long segments, goes on to shorter
ones for the rows that are left, and computes exact scores only for those that
no bound has ruled out.

The score is the inner product, half of what the squared lengths exceed the
squared distance by.  The same bound then reads: the score is at most the inner
product of the two rows of statistics, each times the root of n.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import stored
from gannet.llm.vectors import Best, best_rows, compare_blocks, complete_vectors, matrices

# Components in a segment, from coarse to fine.
SEGMENTS = (16, 4)
# Queries and rows that are compared at a time; bounds the memory of the score tables.
QUERY_TILE = 128
ROW_TILE = 2048


def segment_statistics(matrix: np.ndarray, size: int) -> np.ndarray:
    """Means and deviations of the segments of each row, times the root of the segment's length."""
    missing = -matrix.shape[1] % size
    segments = np.pad(matrix, ((0, 0), (0, missing))).reshape(len(matrix), -1, size)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(size)


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Best:
    """The ``k`` best other rows for each query."""
    best = Best(len(queries), k)
    if not len(queries) or not len(rows):
        return best
    # Bounds are rounded, so they get some room in proportion to the lengths.
    room = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    levels = [(segment_statistics(queries, size), segment_statistics(rows, size)) for size in SEGMENTS]
    for first in range(0, len(rows), ROW_TILE):
        for top in range(0, len(queries), QUERY_TILE):
            q = np.arange(top, min(top + QUERY_TILE, len(queries)))
            r = np.arange(first, min(first + ROW_TILE, len(rows)))
            needed = best.floor[q] - room[q]
            alive = np.ones((len(q), len(r)), bool)
            for of_queries, of_rows in levels:
                alive &= of_queries[q] @ of_rows[r].T >= needed[:, None]
                some_query, some_row = alive.any(axis=1), alive.any(axis=0)
                q, r, needed, alive = q[some_query], r[some_row], needed[some_query], alive[some_query][:, some_row]
            if not alive.size:
                continue
            alive &= query_ids[q][:, None] != row_ids[r]
            score = np.where(alive, queries[q] @ rows[r].T, -np.inf)
            # The k-th best score of this tile alone already rules out most of it.
            lowest = best.floor[q]
            if len(r) > k:
                lowest = np.maximum(lowest, np.partition(score, len(r) - k, axis=1)[:, len(r) - k])
            hit, row = np.nonzero(alive & (score >= lowest[:, None]))
            best.add(q[hit], score[hit, row], row_ids[r[row]])
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row that satisfies ``is_query``, the ``k`` other rows with the largest inner product.

    ``vectors`` needs vec_id and vector; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and a query has fewer rows where the table has.  Scores are exact as long as
    the products and their sums are whole numbers below 2**53.  Rows without an
    id, without a vector or with a missing or non-finite component take no part;
    of rows that share an id the smallest vector counts; a shorter vector counts
    as followed by zeros.  An empty table gives no rows.
    """
    rows = stored(complete_vectors(vectors), "search-vectors")

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        ids, other_ids = queries["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        wanted, offered = matrices(queries["vector"], others["vector"])
        best = search_block(wanted, ids, offered, other_ids, k)
        return pa.table({"query_id": ids[best.slot], "vec_id": best.vec_id, "score": best.score})

    found = compare_blocks(rows.where(is_query), rows, F.lit(0), compare, "query_id bigint, vec_id bigint, score double")
    return best_rows(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")

