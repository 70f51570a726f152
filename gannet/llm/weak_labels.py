"""A quality classifier learned from overlapping heuristics instead of labels.

Each heuristic labels a document good or bad, or abstains.  None is right
always, and how often each errs is unknown.  Expectation-maximisation estimates
it from how they agree: the probability that a document is good follows from
the votes and the accuracies, and the accuracies from those probabilities.  The
resulting soft labels train a linear scorer on hashed word features, which then
judges every document, including those on which the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gannet.llm.words import SPACED, Words, mix, read_words, slices

FEATURE_BITS = 18
# Bound of the training sample; the accuracies are estimated from the votes on all documents.
SAMPLE_DOCUMENTS = 2_500
# The thresholds of the heuristics are set so wide that they blame at most this share of good texts.
FALSE_ALARMS = 0.001
GOOD, BAD, ABSTAIN = 1, 0, 2


def _per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """Sum of per-byte flags over each text."""
    sums = np.append(0, np.cumsum(flags, dtype=np.int64))
    return sums[words.offsets[1:]] - sums[words.offsets[:-1]]


def _vote(value: np.ndarray, good_below: float, bad_above: float) -> np.ndarray:
    return np.where(value <= good_below, GOOD, np.where(value >= bad_above, BAD, ABSTAIN))


def repeats(words: Words) -> np.ndarray:
    """True for each word that its text already had."""
    text = words.text_of_word()
    order = np.lexsort((words.hash, text))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (words.hash[order][1:] == words.hash[order][:-1]) & (text[order][1:] == text[order][:-1])
    return again


def votes(words: Words) -> np.ndarray:
    """One column per heuristic: symbols, capitals, bars and exclamation marks, repeated words, stutter."""
    n = np.maximum(words.counts(), 1)
    data = words.data
    capitals = _per_text(words, (data >= 65) & (data <= 90))
    letters = np.maximum(capitals + _per_text(words, (data >= 97) & (data <= 122)), 1)
    text = words.text_of_word()
    repeated = np.bincount(text[repeats(words)], minlength=len(n))
    stutter = np.append(False, (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1]))[:len(text)]
    found = np.column_stack([
        _vote(_per_text(words, np.isin(data, list(b"#*$%&<>{}[]\\^~=+"))) / n, 0.1, 0.5),
        _vote(capitals / letters, 0.15, 0.5),
        _vote(_per_text(words, np.isin(data, list(b"|!"))) / n, 0.05, 0.3),
        _vote(np.where(n >= 50, repeated / n, 0.5), 0.45, 0.75),
        _vote(np.bincount(text[stutter], minlength=len(n)) / n, 0.05, 0.25)])
    found[words.counts() == 0] = BAD
    return found


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good document for each distinct vote pattern.

    Expectation-maximisation over pattern counts: their number is bounded by the
    heuristics, not by the documents.  It starts from the majority vote, so that
    "good" keeps its meaning.
    """
    good = ((patterns == GOOD).sum(1) + 1) / ((patterns != ABSTAIN).sum(1) + 2)
    for _ in range(rounds):
        log_odds = np.log((good @ counts + 1) / ((1 - good) @ counts + 1)) * np.ones(len(good))
        for k in range(patterns.shape[1]):
            for vote in (GOOD, BAD, ABSTAIN):
                at = patterns[:, k] == vote
                share = [((p * counts)[at].sum() + 1) / ((p * counts).sum() + 3) for p in (good, 1 - good)]
                if vote == BAD:
                    share[0] = min(share[0], FALSE_ALARMS)
                log_odds[at] += np.log(share[0] / share[1])
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as (text, feature, share of the text's words): words, their beginnings and ends, and repetition."""
    size = len(words.data)
    ends = np.zeros((2, len(words.hash)), np.uint64)
    for k in range(3):
        inside = words.start + k < words.end
        for row, at in ((0, words.start + k), (1, words.end - 1 - k)):
            byte = words.data[np.clip(at, 0, max(size - 1, 0))].astype(np.uint64) + np.uint64(1)
            ends[row] = ends[row] * np.uint64(257) + np.where(inside, byte, np.uint64(0))
    hashed = np.concatenate([words.hash, mix(ends[0] + np.uint64(1 << 40)), mix(ends[1] + np.uint64(1 << 41))])
    feature = (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    again = repeats(words)
    feature = np.append(feature, np.zeros(again.sum(), np.int64))
    text = np.append(np.tile(words.text_of_word(), 3), words.text_of_word()[again])
    return text, feature, 1 / np.maximum(words.counts(), 1)[text]


def fit_scorer(text: np.ndarray, feature: np.ndarray, value: np.ndarray, good: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Logistic regression on soft labels by adaptive gradient steps; the last weight is the bias."""
    weights, scale = np.zeros((1 << FEATURE_BITS) + 1), np.full((1 << FEATURE_BITS) + 1, 1e-8)
    for _ in range(rounds):
        z = np.bincount(text, weights[feature] * value, minlength=len(good)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - good
        slope = np.append(np.bincount(feature, error[text] * value, minlength=len(weights) - 1), error.sum())
        scale += slope ** 2
        weights -= 0.5 * slope / np.sqrt(scale)
    return weights


def score_quality(docs: DataFrame, seed: int = 5) -> DataFrame:
    """Quality of every document: doc_id, n_votes, weak_label (from the heuristics alone), score and good.

    ``docs`` needs doc_id and text.  ``score`` is the scorer's probability that
    the text is good, ``good`` whether it reaches one half.  A text that is
    missing or has no words is bad, with score 0.  An empty table gives an
    empty result.
    """
    schema = "doc_id bigint, draw bigint, pattern array<int>"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = votes(read_words(batch.column("text"), SPACED, fold_case=False)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("draw"),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]),
                                          pa.array(found.ravel()))], ["doc_id", "draw", "pattern"])

    # Copies of a text are drawn one by one, so that a frequent text does not come whole.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
                        "text")
    counted = keyed.mapInArrow(label, schema).groupBy("pattern").count().toPandas()
    if counted.empty:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_votes"),
                           F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("score"), F.lit(False).alias("good"))
    patterns, counts = np.stack(counted["pattern"].to_list()), counted["count"].to_numpy()
    good = dict(zip(map(tuple, patterns.tolist()), estimate_accuracies(patterns, counts).tolist()))

    share = min(1.0, SAMPLE_DOCUMENTS / counts.sum())
    sample = (keyed.where((F.pmod("draw", F.lit(1 << 53)) / F.lit(float(1 << 53)) < share) & F.col("text").isNotNull())
              .select(F.col("text")).toArrow())
    words = read_words(sample.column("text"), SPACED, fold_case=False)
    weights = fit_scorer(*features(words), np.array([good[tuple(v)] for v in votes(words).tolist()]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = read_words(batch.column("text"), SPACED, fold_case=False)
            text, feature, value = features(words)
            z = np.bincount(text, weights[feature] * value, minlength=batch.num_rows) + weights[-1]
            probability = np.where(words.counts() > 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
            found = votes(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array((found != ABSTAIN).sum(1)),
                 pa.array([good.get(tuple(v), 0.5) for v in found.tolist()], pa.float64()), pa.array(probability),
                 pa.array(probability >= 0.5)], ["doc_id", "n_votes", "weak_label", "score", "good"])

    return keyed.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, n_votes bigint, weak_label double, score double, good boolean")
