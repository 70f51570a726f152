"""Ordering, top-k, splits and seeded sampling.

Exact positions over a whole table normally need one task holding every
row (an unpartitioned window).  ``global_positions`` instead cuts the table
into sorted ranges, one a task, and numbers each range from where the ranges
before it end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gannet.sources.sinks import materialize

UNIT_BUCKET_BITS = 16
# monotonically_increasing_id() holds the row's place in its partition in the lower bits, the partition above them.
PLACE_BITS = 33


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns: the same on any partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_bucket(score: Column, descending: bool = False, bits: int = UNIT_BUCKET_BITS) -> Column:
    """Bucket of a score in [0, 1], monotone along the score (reversed for descending orders)."""
    b = F.floor(score * float(1 << bits))
    return -b if descending else b


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                     total: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row in ``order`` (a total order), over the whole table or within each ``by`` group.

    Ranges follow the full sort key, so rows with equal scores or times are
    spread over tasks like any others, and the rows are shuffled once.  They
    are stored with their places, because a range must not change between
    counting and numbering.  With ``total`` the table's row count is added
    under that name.
    """
    order = [*by, *order]
    place = F.monotonically_increasing_id()
    ranges = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "ranges")
    part = F.shiftright("_place", PLACE_BITS)
    # One row a range, as many as the shuffle has partitions.
    sizes = ranges.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_size"))
    everything = Window.orderBy("_range")
    starts = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_size").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"))
    position = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    out = ranges.join(F.broadcast(starts), part == F.col("_range")).withColumn(name, position)
    if by:
        key = F.struct(*by)
        first = out.groupBy(key.alias("_key")).agg(F.min(name).alias("_first"))
        out = out.join(first, key == F.col("_key")).withColumn(name, F.col(name) - F.col("_first") + 1)
    return out.select(*[c for c in df.columns if c != name], name, *([F.col("_total").alias(total)] if total else []))


def ordered_split(df: DataFrame, order: Sequence[Column | str],
                  fraction: float = 0.8, train: str = "train", test: str = "test") -> DataFrame:
    """The first ``floor(fraction * n)`` rows in ``order`` are ``train``, the rest ``test``.

    Adds ``position`` and ``split``.  ``n`` is a one-row aggregate attached
    with a broadcast join (its size is one row).
    """
    ranked = global_positions(df, order, total="_n")
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return (ranked.withColumn("split", F.when(F.col("position") <= cut, train).otherwise(test))
            .drop("_n"))


def random_split(df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Unstratified split with exactly ``ceil(test_fraction * n)`` test rows.

    Rows are ordered by a seeded hash of ``key`` (then the key), so the split
    depends only on the seed and the keys.
    """
    h = seeded_hash(seed, key)
    tagged = df.withColumn("_h", h)
    ranked = global_positions(tagged, ["_h", key], name="_pos", total="_n")
    n_test = F.ceil(F.col("_n") * F.lit(test_fraction))
    return (ranked.withColumn("split", F.when(F.col("_pos") <= n_test, "test").otherwise("train"))
            .drop("_h", "_pos", "_n"))


def sample_n(df: DataFrame, key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash of ``key``.

    A top-``n`` by hash: each partition keeps its best ``n`` and only those
    are merged, so no full sort happens.
    """
    return (df.withColumn("_h", seeded_hash(seed, key))
            .orderBy("_h", key).limit(n).drop("_h"))


def draw_per_group(df: DataFrame, group: str, key: str, n: int = 3, seed: int = 42) -> DataFrame:
    """``min(n, group size)`` distinct rows per group, chosen by a seeded hash of the key.

    Uses a per-group top-``n`` window, which Spark runs as a window group
    limit (each partition keeps only ``n`` candidates per group before the
    shuffle), so a huge group costs one pass, not one sort.
    """
    w = Window.partitionBy(group).orderBy(seeded_hash(seed, key), key)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def cap_per_key(df: DataFrame, key: str, order: Sequence[Column | str], n: int = 20,
                name: str = "position") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered 1..n."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def last_n(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], n: int,
           name: str = "position") -> DataFrame:
    """The last ``n`` rows of each key by ``order`` (given descending), numbered oldest first."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    kept = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    size = Window.partitionBy(*keys)
    return (kept.withColumn(name, (F.count(F.lit(1)).over(size) - F.col("_r") + 1).cast("int"))
            .drop("_r"))


def top_n_by_total(df: DataFrame, key: str, measure: str, n: int = 10, name: str = "rank") -> DataFrame:
    """The ``n`` keys with the largest totals (ties by key ascending), ranked 1..n.

    ``df`` holds one row per key; the top-``n`` is a bounded take, not a sort of all keys.
    """
    top = df.orderBy(F.desc(measure), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc(measure), F.asc(key))
    # At most ``n`` rows reach this window.
    return top.withColumn(name, F.row_number().over(w).cast("int"))


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``: a bounded take from each partition, not a sort of the table."""
    return df.orderBy(*order).limit(n)


def flag_top_fraction(df: DataFrame, score: str, key: str, fraction: float) -> DataFrame:
    """The ``max(1, floor(n * fraction))`` highest scores (ties by key ascending), ranked.

    Returns the kept rows with ``rank``; no rows in, no rows out.
    """
    ranked = global_positions(df, [F.desc(score), F.asc(key)], name="rank", total="_n")
    k = F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * F.lit(float(fraction))))
    return ranked.where(F.col("rank") <= k).drop("_n")
