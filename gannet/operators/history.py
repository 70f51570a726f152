"""Time-ordered history per key: gap filling, running aggregates and the as-of join.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task, so one seller or store holding a large share of the rows becomes
one huge task.  The operators here split each key's history into time
buckets instead:

1. total each ``(key, bucket)`` (a partial-plus-final aggregate),
2. carry the totals of earlier buckets forward with a window over the bucket
   totals (its size is the number of buckets, bounded by the time span, not
   by the row count), and
3. finish inside each ``(key, bucket)`` with a window partitioned by both, so
   a hot key is spread over as many tasks as it has buckets.

The join back in step 3 and the final window share one hash partitioning on
``(key, bucket)``, so the fact rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def day_bucket(ts: Column | str) -> Column:
    """Default history bucket: the calendar day of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("day", col)


def fill_gaps(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Forward-fill then back-fill ``cols`` within each ``by`` group, in ``order``.

    A group with no value at all stays null; values never cross groups.  Meant
    for dimension-sized tables (one row per store and week); see
    ``gannet.plans.retail`` for how the fact table reuses the filled values.
    """
    fwd = Window.partitionBy(*by).orderBy(*order).rowsBetween(_UNBOUNDED, 0)
    bwd = Window.partitionBy(*by).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.last(c, True).over(fwd), F.first(c, True).over(bwd)))
    return out


def prior_aggregates(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                     bucket: Column, sums: Mapping[str, Column] | None = None,
                     include_current: bool = False, key_totals: bool = False,
                     maxes: Mapping[str, Column] | None = None) -> DataFrame:
    """Add, per row, running sums (and running maxima) over the earlier rows of its key.

    ``order`` must be a total order within a key and ``bucket`` must never
    decrease along it (for example the day of the first ordering timestamp).
    With ``include_current`` the row's own values are included.  With
    ``key_totals`` each sum's total over the whole key is added as
    ``<name>_total``, taken from the bucket totals at no extra pass.
    ``maxes`` work like ``sums`` with ``max`` (nulls skipped; null when no
    earlier value), which gives "the latest X so far" when X is ordered by
    time.  Rows whose bucket is null see nothing before them and are not seen
    by others.
    """
    by = list(by)
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    vals = {name: f"_v_{name}" for name in [*sums, *maxes]}
    # One struct holds key and bucket.  Its null fields equal each other, so rows with a null key
    # form a group too, and the join and the final window share one shuffle of the rows.
    tagged = df.withColumn("_at", F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(by)], bucket.alias("bucket")))
    for name, expr in [*sums.items(), *maxes.items()]:
        tagged = tagged.withColumn(vals[name], expr)

    totals = (tagged.where(F.col("_at.bucket").isNotNull()).groupBy("_at")
              .agg(*[F.sum(vals[n]).alias(vals[n]) for n in sums],
                   *[F.max(vals[n]).alias(vals[n]) for n in maxes]))
    whole = Window.partitionBy(*[f"_at.k{i}" for i in range(len(by))])
    before = whole.orderBy("_at.bucket").rowsBetween(_UNBOUNDED, -1)
    extra = [F.sum(vals[n]).over(whole).alias(f"{n}_total") for n in sums] if key_totals else []
    carry = totals.select(F.col("_at").alias("_carried_at"),
                          *[F.coalesce(F.sum(vals[n]).over(before), F.lit(0)).alias(f"_c_{n}") for n in sums],
                          *[F.max(vals[n]).over(before).alias(f"_c_{n}") for n in maxes], *extra)

    out = tagged.join(carry, F.col("_at") == F.col("_carried_at"), "left")
    end = 0 if include_current else -1
    within = Window.partitionBy("_at").orderBy(*order).rowsBetween(_UNBOUNDED, end)
    known = F.col("_at.bucket").isNotNull()
    for n in sums:
        running = F.coalesce(F.sum(vals[n]).over(within), F.lit(0))
        out = out.withColumn(n, F.when(known, F.coalesce(F.col(f"_c_{n}"), F.lit(0)) + running).otherwise(F.lit(0)))
    for n in maxes:
        running = F.max(vals[n]).over(within)
        out = out.withColumn(n, F.when(known, F.greatest(F.col(f"_c_{n}"), running)))
    return out.drop("_at", "_carried_at", *vals.values(), *[f"_c_{n}" for n in vals])


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              right_order: Sequence[str], payload: Sequence[str], bucket=day_bucket,
              name: str = "match") -> DataFrame:
    """For each left row, the latest right row of the same key at or before its time.

    Right rows are ordered by ``(right_time, *right_order)``; equal times
    match.  The match is carried as one struct column ``name`` holding
    ``payload`` (null when nothing matches), so a null field is never filled
    from an older row.  Rows with a null time never match.
    """
    by = list(by)
    rkey = [F.col(right_time).alias("_t"), *[F.col(c) for c in right_order]]
    r = (right.where(F.col(right_time).isNotNull())
         .select(*by, F.struct(*rkey).alias("_rk"), F.struct(*payload).alias("_p"))
         .withColumn("_bucket", bucket(F.col("_rk._t"))))

    # Last right row of each (key, bucket), then the last one of any earlier bucket.
    last_in_bucket = r.groupBy(*by, "_bucket").agg(F.max_by("_p", "_rk").alias("_p"))
    lkeys = (left.where(F.col(left_time).isNotNull())
             .select(*by, bucket(F.col(left_time)).alias("_bucket")).distinct())
    marks = (last_in_bucket.withColumn("_side", F.lit(1))
             .unionByName(lkeys.withColumn("_side", F.lit(0))
                          .withColumn("_p", F.lit(None).cast(last_in_bucket.schema["_p"].dataType))))
    prev = Window.partitionBy(*by).orderBy("_bucket", "_side").rowsBetween(_UNBOUNDED, -1)
    carry = (marks.withColumn("_carry", F.last("_p", True).over(prev))
             .where(F.col("_side") == 0).select(*by, "_bucket", "_carry"))

    # Inside a bucket: right rows sort before left rows of the same time.  Left
    # rows travel whole, as one struct, so no row id is needed to join back.
    left_cols = left.columns
    lside = left.select(*by, bucket(F.col(left_time)).alias("_bucket"),
                        F.struct(*left_cols).alias("_row"),
                        F.struct(F.col(left_time).alias("_t"),
                                 *[F.lit(None).cast(r.schema["_rk"].dataType[c].dataType).alias(c)
                                   for c in right_order]).alias("_rk"),
                        F.lit(None).cast(r.schema["_p"].dataType).alias("_p"),
                        F.lit(1).alias("_side"))
    rside = r.select(*by, "_bucket",
                     F.lit(None).cast(lside.schema["_row"].dataType).alias("_row"),
                     "_rk", "_p", F.lit(0).alias("_side"))
    upto = (Window.partitionBy(*by, "_bucket")
            .orderBy(F.col("_rk._t"), "_side", *[F.col(f"_rk.{c}") for c in right_order])
            .rowsBetween(_UNBOUNDED, 0))
    inner = (lside.unionByName(rside)
             .withColumn("_m", F.last("_p", True).over(upto))
             .where(F.col("_side") == 1))
    return (inner.join(carry, on=[*by, "_bucket"], how="left")
            .select(*[F.col(f"_row.{c}").alias(c) for c in left_cols],
                    F.when(F.col(f"_row.{left_time}").isNotNull(), F.coalesce("_m", "_carry")).alias(name)))
