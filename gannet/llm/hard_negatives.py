"""Mine hard negatives: rows of another label that score close below a positive.

Rows are kept in length buckets, and each bucket holds the rows in order of
every coordinate of their directions.  To reach a score, the angle between a
row and the anchor must stay below a limit that follows from the bucket's
greatest length, and this confines every coordinate of the row to a range.
For the coordinates in which the anchor itself is largest, the rows in range are
read off the sorted lists and the sets are intersected; only rows in all of them
are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import stored
from gannet.llm.vectors import Best, best_rows, compare_blocks, complete_vectors, matrices

# Rows in a length bucket, anchors that are scored at a time, and coordinates whose ranges are intersected.
BUCKET_ROWS = 2048
ANCHOR_TILE = 128
FOCUS = 3


class LengthBucket:
    """Rows of similar length, with their positions sorted by each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        self.rows = rows
        self.longest = lengths.max()
        directions = rows / np.maximum(lengths, np.finfo(float).tiny)[:, None]
        axes = np.ascontiguousarray(directions.T)
        self.order = np.argsort(axes, axis=1)
        self.sorted = np.take_along_axis(axes, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, length: float, needed: float) -> np.ndarray:
        """True for every row that can have an inner product of ``needed`` with the anchor; some others too."""
        if needed <= 0 or not length:
            return np.full(len(self.rows), needed <= 0)
        cosine = needed / (length * max(self.longest, np.finfo(float).tiny)) - 1e-9
        if cosine > 1:
            return np.zeros(len(self.rows), bool)
        direction = anchor / length
        widest = np.arccos(max(cosine, -1.0))
        inside = None
        for axis in np.argsort(-np.abs(direction))[:FOCUS]:
            angle = np.arccos(np.clip(direction[axis], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - 1e-9, np.cos(max(0.0, angle - widest)) + 1e-9
            first, last = np.searchsorted(self.sorted[axis], [low, high])
            feasible = np.zeros(len(self.rows), bool)
            feasible[self.order[axis, first:last]] = True
            inside = feasible if inside is None else inside & feasible
        return inside


def scored_candidates(anchors: np.ndarray, rows: np.ndarray, needed):
    """Exact scores of all rows that can reach what an anchor needs, bucket by bucket, longest rows first.

    ``needed()`` gives the score that each anchor needs at the time.  Yields the
    positions of anchors and of rows, and for each pair the score, or minus
    infinity if it was ruled out.
    """
    anchor_lengths, lengths = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    by_length = np.argsort(-lengths, kind="stable")
    for at in range(0, len(rows), BUCKET_ROWS):
        members = by_length[at:at + BUCKET_ROWS]
        bucket = LengthBucket(rows[members], lengths[members])
        for top in range(0, len(anchors), ANCHOR_TILE):
            tile = np.arange(top, min(top + ANCHOR_TILE, len(anchors)))
            limits = needed()[tile]
            possible = np.stack([bucket.candidates(anchors[a], anchor_lengths[a], limit)
                                 for a, limit in zip(tile, limits)])
            chosen = np.flatnonzero(possible.any(axis=0))
            if len(chosen):
                score = anchors[tile] @ bucket.rows[chosen].T
                yield tile, members[chosen], np.where(possible[:, chosen], score, -np.inf)


def find_positives(vectors: DataFrame, is_anchor: Column, k: int) -> DataFrame:
    """The ``k`` other rows of its own label that score highest with each anchor: anchor_id, vec_id, score."""
    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        ids, other_ids = anchors["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        best = Best(len(ids), k)
        for tile, rows, score in scored_candidates(*matrices(anchors["vector"], others["vector"]), lambda: best.floor):
            score[ids[tile][:, None] == other_ids[rows]] = -np.inf
            lowest = best.floor[tile]
            if len(rows) > k:
                lowest = np.maximum(lowest, np.partition(score, len(rows) - k, axis=1)[:, len(rows) - k])
            anchor, row = np.nonzero((score >= lowest[:, None]) & (score > -np.inf))
            best.add(tile[anchor], score[anchor, row], other_ids[rows[row]])
        return pa.table({"anchor_id": ids[best.slot], "vec_id": best.vec_id, "score": best.score})

    found = compare_blocks(vectors.where(is_anchor), vectors, F.col("label"), compare,
                           "anchor_id bigint, vec_id bigint, score double")
    return best_rows(found, ["anchor_id"], k)


def find_negatives(vectors: DataFrame, positives: DataFrame, k: int, window: tuple[int, int]) -> DataFrame:
    """For each positive the ``k`` highest-scoring rows of other labels inside its window of scores."""
    lowest, highest = window
    by_anchor = positives.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    anchors = vectors.join(by_anchor, vectors["vec_id"] == by_anchor["anchor_id"]).select(
        "vec_id", "label", "vector", F.col("positives.vec_id").alias("positive_ids"),
        F.col("positives.score").alias("positive_scores"))

    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        ids, other_ids = anchors["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        codes = pa.chunked_array([*anchors["label"].chunks, *others["label"].chunks]).combine_chunks().dictionary_encode()
        labels, other_labels = np.split(codes.indices.to_numpy(), [len(ids)])
        # One slot for each positive of an anchor.
        lists = anchors["positive_ids"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        positive_ids = lists.flatten().to_numpy()
        positive_score = anchors["positive_scores"].combine_chunks().flatten().to_numpy()
        first = np.searchsorted(owner, np.arange(len(ids)))
        best = Best(len(owner), k)

        # The window of a negative score is empty.
        least = np.where(positive_score < 0, np.inf, positive_score * lowest / 100)

        def needed() -> np.ndarray:
            limits = np.maximum(least, best.floor)
            return np.minimum.reduceat(limits, first) if len(first) else limits

        for tile, rows, score in scored_candidates(*matrices(anchors["vector"], others["vector"]), needed):
            score[labels[tile][:, None] == other_labels[rows]] = -np.inf
            slots = np.arange(*np.searchsorted(owner, [tile[0], tile[-1] + 1]))
            mine = score[owner[slots] - tile[0]]
            bound = positive_score[slots][:, None]
            slot, row = np.nonzero((mine >= best.floor[slots][:, None]) & (100 * mine >= lowest * bound)
                                   & (100 * mine <= highest * bound))
            best.add(slots[slot], mine[slot, row], other_ids[rows[row]])
        return pa.table({"anchor_id": ids[owner[best.slot]], "positive_id": positive_ids[best.slot],
                         "positive_score": positive_score[best.slot], "vec_id": best.vec_id, "score": best.score})

    found = compare_blocks(anchors, vectors, F.lit(0), compare,
                           "anchor_id bigint, positive_id bigint, positive_score double, vec_id bigint, score double")
    return best_rows(found, ["anchor_id", "positive_id"], k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every anchor and positive, ready for contrastive training.

    ``vectors`` needs vec_id, label and vector; other columns are ignored.  An
    anchor's positives are the ``positives`` other rows of its label with the
    largest inner product; the negatives of a positive are the ``negatives``
    highest-scoring rows of other labels whose score lies within ``window``, in
    per cent of the positive's.  Fewer are returned where there are fewer.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; ties go to the smaller id.  Scores are exact as long as a
    hundred times the sums of products are whole numbers below 2**53.

    Rows without an id, a label or a vector, or with a missing or non-finite
    component take no part; of rows that share an id the smallest counts; a
    shorter vector counts as followed by zeros.  An empty table gives no rows.
    """
    rows = stored(complete_vectors(vectors, "label"), "labelled-vectors")
    found = stored(find_positives(rows, is_anchor, positives), "positives")
    return find_negatives(rows, found, negatives, window).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
