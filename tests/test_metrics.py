import math
from collections import Counter

import pytest

from gannet.operators import metrics


def _labels(spark, true, pred):
    return spark.createDataFrame(list(zip(true, pred)), "true_label int, predicted_label int")


def test_accuracy_example(spark):
    row = metrics.accuracy(_labels(spark, [0, 0, 1, 2], [0, 1, 1, 1])).first()
    assert (row.n, row.correct, row.accuracy) == (4, 2, 0.5)


def test_accuracy_of_no_rows_is_null(spark):
    row = metrics.accuracy(spark.createDataFrame([], "true_label int, predicted_label int")).first()
    assert (row.n, row.correct, row.accuracy) == (0, 0, None)


def test_classification_report_example(spark):
    rows = {r.row_label: r for r in
            metrics.classification_report(_labels(spark, [0, 0, 1, 2], [0, 1, 1, 1])).collect()}
    assert [round(rows[c].f1_score, 4) for c in ("0", "1", "2")] == [0.6667, 0.5, 0.0]
    assert round(rows["macro avg"].f1_score, 4) == 0.3889
    assert round(rows["weighted avg"].f1_score, 4) == 0.4583
    assert rows["accuracy"].precision is None and rows["accuracy"].f1_score == 0.5
    assert {r.support for k, r in rows.items() if not k.isdigit()} == {4}
    assert {r.overall_accuracy for r in rows.values()} == {0.5}


def test_confusion_matrix_has_full_grid(spark):
    rows = metrics.confusion_matrix(_labels(spark, [0, 0, 1, 5], [0, 1, 1, 1])).collect()
    grid = {(r.true_label, r.predicted_label): r["count"] for r in rows}
    assert len(grid) == 9
    assert grid[(0, 0)] == 1 and grid[(5, 1)] == 1 and grid[(5, 5)] == 0 and grid[(1, 0)] == 0


def _scores(spark, scores, labels):
    return spark.createDataFrame([(f"o{i}", s, y) for i, (s, y) in enumerate(zip(scores, labels))],
                                 "order_id string, late_risk double, late_delivery int")


def test_ranking_metric_examples(spark):
    df = _scores(spark, [0.9, 0.8, 0.7, 0.1], [1, 0, 1, 0])
    assert metrics.roc_auc(df, "late_risk", "late_delivery").first().roc_auc == pytest.approx(0.75)
    assert metrics.average_precision(df, "late_risk", "late_delivery").first().average_precision == \
        pytest.approx(0.8333, abs=1e-4)
    top = metrics.precision_at_top(df, "late_risk", "late_delivery", "order_id").first()
    assert (top.n, top.k, top.precision_at_20) == (4, 1, 1.0)


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(scores, labels):
    total = sum(labels)
    ap, prev_recall = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        sel = [y for s, y in zip(scores, labels) if s >= t]
        recall, precision = sum(sel) / total, sum(sel) / len(sel)
        ap += (recall - prev_recall) * precision
        prev_recall = recall
    return ap


def test_ranking_metrics_match_brute_force_with_ties(spark):
    # Made-up scores with many ties and both ends of [0, 1].
    scores = [round((i * 37 % 23) / 22, 2) for i in range(200)] + [0.0, 1.0, 1.0]
    labels = [1 if (i * 11) % 5 == 0 else 0 for i in range(203)]
    df = _scores(spark, scores, labels)
    assert metrics.roc_auc(df, "late_risk", "late_delivery").first().roc_auc == \
        pytest.approx(_brute_auc(scores, labels))
    assert metrics.average_precision(df, "late_risk", "late_delivery").first().average_precision == \
        pytest.approx(_brute_ap(scores, labels))


def test_ranking_metrics_with_one_class_are_null(spark):
    df = _scores(spark, [0.2, 0.3], [0, 0])
    assert metrics.roc_auc(df, "late_risk", "late_delivery").first().roc_auc is None
    assert metrics.average_precision(df, "late_risk", "late_delivery").first().average_precision is None


def _pairs(spark, rows):
    return spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(rows)],
                                 "item_id long, prediction string, target string")


@pytest.mark.parametrize("pred,expected", [("a b c d", 77.88), ("a b c d x", 66.87), ("a b c", 0.0)])
def test_bleu_examples(spark, pred, expected):
    assert metrics.corpus_bleu(_pairs(spark, [(pred, "a b c d e")]), "item_id").first().bleu == expected


def _brute_bleu(pairs):
    match, total = [0] * 4, [0] * 4
    c_len = r_len = 0
    for pred, ref in pairs:
        c, r = pred.split(), ref.split()
        c_len, r_len = c_len + len(c), r_len + len(r)
        for n in range(1, 5):
            cg = Counter(tuple(c[i:i + n]) for i in range(len(c) - n + 1))
            rg = Counter(tuple(r[i:i + n]) for i in range(len(r) - n + 1))
            match[n - 1] += sum(min(v, rg[g]) for g, v in cg.items())
            total[n - 1] += sum(cg.values())
    if min(match) == 0 or min(total) == 0:
        return 0.0
    bp = 1.0 if c_len > r_len else math.exp(1 - r_len / c_len)
    return round(100 * bp * math.exp(sum(math.log(m / t) for m, t in zip(match, total)) / 4), 2)


def test_bleu_matches_brute_force(spark):
    # Made-up sentences with repeated words, so clipping matters.
    rows = [("the cat the cat sat on the mat", "the cat sat on the mat"),
            ("a a a a b", "a b a b a"), ("x", "x y z"), ("one two three four five six", "one two three four five")]
    assert metrics.corpus_bleu(_pairs(spark, rows), "item_id").first().bleu == _brute_bleu(rows)


def test_exact_match_ignores_case_and_edge_space(spark):
    rows = [(" Hello World\n", "hello world"), ("hello  world", "hello world"), ("\tA", "a"), ("b", "c")]
    row = metrics.exact_match(_pairs(spark, rows)).first()
    assert (row.n, row.matches, row.exact_match) == (4, 2, 50.0)
