"""Evaluation metrics as distributed aggregates.

Classifier metrics start from per-(true, predicted) counts, a partial-plus-final
aggregate whose size is the number of classes squared.  Ranking metrics
(ROC-AUC, average precision) start from per-score counts and carry cumulative
counts along the score order with ``prior_aggregates`` (bucketed, so no single
task sorts every row).  Text metrics count n-grams with an explode and a
grouped aggregate keyed by pair, so long texts are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gannet.functions.text import normalize_text, tokens
from gannet.operators.history import prior_aggregates
from gannet.operators.ranking import flag_top_fraction, unit_bucket


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------- classifiers

def argmax_prediction(vector: Column | str, width: int = 10) -> Column:
    """0-based position of the largest of the first ``width`` elements (first one on ties)."""
    head = F.slice(_col(vector), 1, width)
    return (F.array_position(head, F.array_max(head)) - 1).cast("int")


def non_null_count(vector: Column | str) -> Column:
    """Number of non-null elements of an array."""
    return F.size(F.filter(_col(vector), lambda x: x.isNotNull()))


def pair_counts(df: DataFrame, true: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Count per observed ``(true, predicted)`` pair."""
    return df.groupBy(F.col(true).alias("true_label"), F.col(pred).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count"))


def accuracy(df: DataFrame, true: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """One row: ``n``, ``correct`` and ``accuracy`` (null when there are no rows)."""
    hit = F.when(F.col(true) == F.col(pred), 1).otherwise(0)
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")))


def confusion_matrix(df: DataFrame, true: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Counts over the full grid of classes (every label seen as true or predicted), zeros included.

    The grid is the output itself: classes squared rows, built from the
    pair counts (one small aggregate) rather than from the input rows.
    """
    counts = pair_counts(df, true, pred).where(F.col("true_label").isNotNull() & F.col("predicted_label").isNotNull())
    classes = (counts.select(F.col("true_label").alias("c"))
               .unionByName(counts.select(F.col("predicted_label").alias("c"))).distinct())
    grid = (classes.agg(F.sort_array(F.collect_list("c")).alias("cs"))
            .select(F.explode("cs").alias("true_label"), "cs")
            .select("true_label", F.explode("cs").alias("predicted_label")))
    return (grid.join(counts, ["true_label", "predicted_label"], "left")
            .select("true_label", "predicted_label", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(df: DataFrame, true: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Per-class precision, recall, F1 and support, then ``accuracy``, ``macro avg``, ``weighted avg`` rows.

    A ratio with a zero denominator is 0.  ``overall_accuracy`` repeats the
    accuracy on every row.
    """
    counts = pair_counts(df, true, pred).where(F.col("true_label").isNotNull() & F.col("predicted_label").isNotNull())
    by_true = counts.groupBy(F.col("true_label").alias("c")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("count")).otherwise(0)).alias("tp"))
    by_pred = counts.groupBy(F.col("predicted_label").alias("c")).agg(F.sum("count").alias("predicted"))
    per = by_true.join(by_pred, "c", "full").select(
        "c", F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per = per.select("c", "support", ratio(F.col("tp"), F.col("predicted")).alias("precision"),
                     ratio(F.col("tp"), F.col("support")).alias("recall"), "tp")
    per = per.withColumn("f1_score", F.when((F.col("precision") + F.col("recall")) > 0,
                                            2 * F.col("precision") * F.col("recall")
                                            / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    totals = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"), F.count(F.lit(1)).alias("k"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1_score") * F.col("support")).alias("wf"))
    totals = totals.withColumn("acc", ratio(F.col("tp"), F.col("n")))
    n = F.col("n").cast("bigint")

    def row(label, p, r, f, o):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        n.alias("support"), F.lit(o).alias("o"))

    none = F.lit(None)
    summary = totals.select(F.explode(F.array(
        row("accuracy", none, none, F.col("acc"), 1),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 2),
        row("weighted avg", ratio(F.col("wp"), F.col("n")), ratio(F.col("wr"), F.col("n")),
            ratio(F.col("wf"), F.col("n")), 3))).alias("r"), "acc").select("r.*", "acc")
    # ``totals`` is a one-row aggregate.
    rows = per.crossJoin(totals.select("acc")).select(
        F.col("c").cast("string").alias("row_label"), "precision", "recall", "f1_score",
        F.col("support").cast("bigint").alias("support"), F.lit(0).alias("o"), "acc")
    return (rows.unionByName(summary)
            .select("row_label", "precision", "recall", "f1_score", "support", F.col("acc").alias("overall_accuracy")))


# --------------------------------------------------------------------------- ranking metrics

def score_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score (scores in [0, 1]): positives, rows, and cumulative counts from the top score down.

    Adds ``cum_pos`` and ``cum_n`` (this score included) and the totals
    ``cum_pos_total`` and ``cum_n_total``.
    """
    per = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("bigint")).alias("pos"), F.count(F.lit(1)).alias("rows"))
    return prior_aggregates(per, by=[], order=[F.desc("s")], bucket=unit_bucket(F.col("s"), descending=True),
                            sums={"cum_pos": F.col("pos"), "cum_n": F.col("rows")},
                            include_current=True, key_totals=True)


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: ``n``, ``positives`` and the exact ROC-AUC (ties count half; null when a class is empty)."""
    curve = score_curve(df, score, label)
    neg = F.col("rows") - F.col("pos")
    neg_total = F.col("cum_n_total") - F.col("cum_pos_total")
    neg_below = neg_total - (F.col("cum_n") - F.col("cum_pos"))
    agg = curve.agg(F.sum("rows").alias("n"), F.sum("pos").alias("positives"),
                    F.sum(F.col("pos").cast("double") * (neg_below + 0.5 * neg)).alias("_u"))
    pairs = F.col("positives").cast("double") * (F.col("n") - F.col("positives")).cast("double")
    return agg.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.when(pairs > 0, F.col("_u") / pairs).alias("roc_auc"))


def average_precision(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: ``n``, ``positives`` and step-wise average precision (null without positives)."""
    curve = score_curve(df, score, label)
    agg = curve.agg(F.sum("rows").alias("n"), F.sum("pos").alias("positives"),
                    F.sum(F.col("pos").cast("double") * F.col("cum_pos") / F.col("cum_n")).alias("_s"))
    return agg.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                      F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).alias("average_precision"))


def precision_at_top(df: DataFrame, score: str, label: str, key: str, fraction: float = 0.2) -> DataFrame:
    """One row: ``n``, ``k = max(1, floor(fraction n))`` and the positive share among the top ``k``.

    Top means highest score first, ties by key ascending.  ``precision_at_20``
    is null when there are no rows.
    """
    top = flag_top_fraction(df, score, key, fraction).agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.col(label).cast("bigint")).alias("_hits"))
    n = df.agg(F.count(F.lit(1)).alias("n"))
    # Both sides are one-row aggregates.
    return n.crossJoin(top).select(
        "n", F.when(F.col("n") > 0, F.col("k")).otherwise(F.lit(0)).cast("bigint").alias("k"),
        F.when(F.col("n") > 0, F.col("_hits").cast("double") / F.col("k")).alias("precision_at_20"))


# --------------------------------------------------------------------------- text metrics

def exact_match(pairs: DataFrame, prediction: str = "prediction", target: str = "target") -> DataFrame:
    """One row: ``n``, ``matches`` and percent exact matches after edge-trimming and lower-casing."""
    hit = F.when(normalize_text(prediction) == normalize_text(target), 1).otherwise(0)
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("matches"))
    return agg.withColumn("exact_match", F.when(F.col("n") > 0,
                                                F.round(100.0 * F.col("matches") / F.col("n"), 2)))


def _ngrams(toks: Column, n: int) -> Column:
    """All n-grams of a token array as space-joined strings (empty when too short)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(toks) - n + 1, F.lit(0)))
    return F.when(F.size(toks) >= n, F.transform(starts, lambda i: F.array_join(F.slice(toks, i, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


def corpus_bleu(pairs: DataFrame, key: str, prediction: str = "prediction", target: str = "target",
                max_n: int = 4) -> DataFrame:
    """One row: ``n`` (pairs) and corpus BLEU-``max_n`` times 100, unsmoothed, rounded to two decimals.

    Candidate n-gram counts are clipped to the reference counts of the same
    pair; the counting is a grouped aggregate keyed by ``(pair, n, gram)``.
    """
    toks = pairs.select(F.col(key).alias("_pair"), tokens(prediction).alias("_c"), tokens(target).alias("_r"))
    lengths = toks.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("_c")).alias("c_len"),
                       F.sum(F.size("_r")).alias("r_len"))

    # One explode per row over all n-gram orders of both sides, so each text is read once.
    def tagged(side: str, n: int, in_c: int) -> F.Column:
        return F.transform(_ngrams(F.col(side), n), lambda g: F.struct(
            F.lit(n).alias("order"), g.alias("gram"), F.lit(in_c).alias("in_c"), F.lit(1 - in_c).alias("in_r")))

    parts = [tagged(side, n, in_c) for n in range(1, max_n + 1) for side, in_c in (("_c", 1), ("_r", 0))]
    grams = toks.select("_pair", F.explode(F.concat(*parts)).alias("g")).select("_pair", "g.*")
    clipped = (grams.groupBy("_pair", "order", "gram").agg(F.sum("in_c").alias("c"), F.sum("in_r").alias("r"))
               .groupBy("order").agg(F.sum(F.least("c", "r")).alias("match"), F.sum("c").alias("total")))
    p = clipped.agg(*[F.max(F.when(F.col("order") == n, F.try_divide(F.col("match").cast("double"), F.col("total"))))
                      .alias(f"p{n}") for n in range(1, max_n + 1)])
    logs = [F.log(F.col(f"p{n}")) for n in range(1, max_n + 1)]
    all_pos = None
    for n in range(1, max_n + 1):
        cond = F.coalesce(F.col(f"p{n}") > 0, F.lit(False))
        all_pos = cond if all_pos is None else all_pos & cond
    mean_log = sum(logs[1:], logs[0]) / float(max_n)
    bp = F.when(F.col("c_len") > F.col("r_len"), 1.0).otherwise(F.exp(1 - F.try_divide(F.col("r_len"), F.col("c_len"))))
    bleu = F.when(all_pos & (F.col("c_len") > 0), F.round(100.0 * bp * F.exp(mean_log), 2)).otherwise(0.0)
    # Both sides are one-row aggregates.
    return lengths.crossJoin(p).select(F.col("n").cast("bigint").alias("n"), bleu.alias("bleu"))
