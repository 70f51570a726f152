"""Quality rules: counts of a text's defects and its n-gram perplexity.

A modified Kneser-Ney model of the bytes inside words is counted by Spark for
every language, from texts without defects, so that it does not learn the
spelling it should find unusual.  Text in an unusual spelling (symbols, shouting, another
language) has a high perplexity a word, text that repeats a few words a low one.
Each language has its own upper and lower bound, and documents outside are
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import stored
from gannet.llm.spelling import word_grams
from gannet.llm.words import SPACED, Words, mix, read_words, slices, span_hashes, windows

ORDER = 4  # bytes of an n-gram
SYMBOLS = list(b"#*$%&|<>")
LEAST_SPREAD = 0.1  # bits a word between the quartiles of a language, where its texts differ less
MAX_SYMBOLS = 10  # per 100 words of a text that the model learns from


class NgramModel(NamedTuple):
    """Probabilities and back-off weights in parallel arrays sorted by the hash of (language, order, n-gram)."""

    languages: list[str]
    gram_hash: np.ndarray
    log_p: np.ndarray
    context_hash: np.ndarray
    log_backoff: np.ndarray


def _key(language: np.ndarray, order: int, code: np.ndarray) -> np.ndarray:
    return mix((language.astype(np.uint64) << np.uint64(40)) | (np.uint64(order) << np.uint64(36)) | code)


def _distinct_words(words: Words, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (language, word) pairs: where each first stands, and which pair each word is."""
    pair = mix(words.hash + language[words.text_of_word()].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, at = np.unique(pair, return_index=True, return_inverse=True)
    return first, at


def _plain(found: dict[str, np.ndarray], min_words: int, max_repeated: int) -> np.ndarray:
    """True for the texts that the model may learn from: long enough, with few repetitions and symbols."""
    n = found["n_words"]
    return ((n >= min_words) & (100 * found["n_repeat_words"] <= max_repeated * n) & (found["n_dup_lines"] == 0)
            & (100 * found["n_symbols"] <= MAX_SYMBOLS * n))


def count_grams(docs: DataFrame, min_words: int, max_repeated: int) -> DataFrame:
    """Byte n-grams inside the words of each language, in texts without defects: lang, code, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = batch.column("lang").dictionary_encode()
            language = names.indices.to_numpy(zero_copy_only=False)
            words = read_words(batch.column("text"), SPACED, fold_case=False)
            first, at = _distinct_words(words, language)
            plain = _plain(_defects(words), min_words, max_repeated)
            times = np.bincount(at, plain[words.text_of_word()], len(first))
            first, times = first[times > 0], times[times > 0]
            word, code = word_grams(words.data, words.start[first], words.end[first], ORDER)
            codes, at = np.unique((language[words.text_of_word()[first]][word].astype(np.uint64) << np.uint64(32)) | code,
                                  return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((codes >> np.uint64(32)).astype(np.int64))),
                 pa.array((codes & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                 pa.array(np.bincount(at, times[word]).astype(np.int64))], ["lang", "code", "n"])

    return (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(count, "lang string, code bigint, n bigint")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


def kneser_ney(counts: DataFrame) -> NgramModel:
    """Modified Kneser-Ney estimates of all orders, interpolated, from the counts of the highest order.

    The model holds the distinct four-byte sequences of each writing system, a
    number that does not follow the size of the corpus.
    """
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    language = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.uint64)
    code, n = rows["code"].to_numpy(np.uint64), rows["n"].to_numpy(np.float64)
    levels = [(language, code, n)]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count the distinct bytes before an n-gram, not how often it occurs.
        key = (levels[-1][0] << np.uint64(32)) | (levels[-1][1] & np.uint64((1 << 8 * order) - 1))
        key, before = np.unique(key, return_counts=True)
        levels.append((key >> np.uint64(32), key & np.uint64(0xFFFFFFFF), before.astype(np.float64)))
    grams, contexts = [], []
    lower: tuple[np.ndarray, np.ndarray] | None = None
    for order, (language, code, n) in enumerate(reversed(levels), 1):
        of_count = [max((n == k).sum(), 1) for k in (1, 2, 3, 4)]
        y = of_count[0] / (of_count[0] + 2 * of_count[1])
        discount = np.clip([0] + [k - (k + 1) * y * of_count[k] / of_count[k - 1] for k in (1, 2, 3)], 0.05, [1, .95, 1.9, 2.9])
        cut = np.minimum(discount[np.minimum(n, 3).astype(int)], n)
        context, at = np.unique((language << np.uint64(32)) | (code >> np.uint64(8)), return_inverse=True)
        total = np.bincount(at, n)
        backoff = np.bincount(at, cut) / total
        if lower is None:
            base = np.full(len(code), 1 / 256)
        else:
            key = (language << np.uint64(32)) | (code & np.uint64((1 << 8 * (order - 1)) - 1))
            base = lower[1][np.searchsorted(lower[0], key)]
        p = (n - cut) / total[at] + backoff[at] * base
        key = (language << np.uint64(32)) | code
        sort = np.argsort(key)
        lower = key[sort], p[sort]
        grams.append((_key(language, order, code), np.log(p)))
        contexts.append((_key(context >> np.uint64(32), order, context & np.uint64(0xFFFFFFFF)), np.log(backoff)))
    arrays = []
    for part in (grams, contexts):
        hashes, values = (np.concatenate(x) for x in zip(*part))
        sort = np.argsort(hashes)
        arrays += [hashes[sort], values[sort]]
    return NgramModel(languages, *arrays)


def _look_up(hashes: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(hashes):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return hashes[at] == keys, values[at]


def log_probability(model: NgramModel, language: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Natural logarithm of each byte's probability after the bytes before it."""
    out, open_ = np.zeros(len(code)), np.arange(len(code))
    for order in range(ORDER, 0, -1):
        part, lang = code[open_] & np.uint64((1 << 8 * order) - 1), language[open_]
        found, log_p = _look_up(model.gram_hash, model.log_p, _key(lang, order, part))
        out[open_[found]] += log_p[found]
        open_, part, lang = open_[~found], part[~found], lang[~found]
        seen, backoff = _look_up(model.context_hash, model.log_backoff, _key(lang, order, part >> np.uint64(8)))
        out[open_[seen]] += backoff[seen]
    out[open_] += np.log(1 / 256)
    return out


def _defects(words: Words) -> dict[str, np.ndarray]:
    """The counts that simple rules look at, per text."""
    n_texts, text, data = len(words.first) - 1, words.text_of_word(), words.data
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=sums[1:])
    symbols = np.append(0, np.cumsum(np.isin(data, SYMBOLS)))

    breaks = np.flatnonzero(data == 0x0A)
    start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - ((end > start) & (data[end - 1] == 0x0A))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(words.offsets, start, side="right") - 1
    lines = span_hashes(data, start, end)
    order = np.lexsort((lines, line_text))
    same = (lines[order][1:] == lines[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])

    at, hashes = windows(words, 3)
    _, which, times = np.unique(mix(hashes + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    inside = np.zeros(len(words.hash), bool)
    for k in range(3):
        inside[again + k] = True
    return {"n_words": words.counts(),
            "word_chars": np.bincount(text, sums[words.end] - sums[words.start], minlength=n_texts),
            "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
            "n_dup_lines": np.bincount(line_text[order][1:][same], minlength=n_texts),
            "n_repeat_words": np.bincount(text[inside], minlength=n_texts)}


def measure(docs: DataFrame, model: NgramModel) -> DataFrame:
    """doc_id, lang, the defect counts, and bits (mean code length of a word; the logarithm of the perplexity)."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {name: i for i, name in enumerate(model.languages)}
        for batch in slices(batches):
            language = np.array([numbers.get(x, len(numbers)) for x in batch.column("lang").to_pylist()], np.int64)
            words = read_words(batch.column("text"), SPACED, fold_case=False)
            first, at = _distinct_words(words, language)
            word, code = word_grams(words.data, words.start[first], words.end[first], ORDER)
            log_p = log_probability(model, language[words.text_of_word()[first]][word], code)
            spelled = np.bincount(word, log_p, minlength=len(first))
            text = words.text_of_word()
            total = np.bincount(text, spelled[at], minlength=batch.num_rows)
            found = _defects(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *[pa.array(found[x].astype(np.int64)) for x in names],
                 pa.array(-total / np.maximum(found["n_words"], 1) / np.log(2))], ["doc_id", "lang", *names, "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                       "text").mapInArrow(read, "doc_id bigint, lang string, " + "".join(f"{x} bigint, " for x in names) + "bits double")


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, width: float = 5.0) -> DataFrame:
    """Defect counts, perplexity and verdict of every document.

    ``docs`` needs doc_id, text and lang; documents without a language share a
    model.  ``base_failed`` marks texts with fewer than ``min_words`` words, or
    more than ``max_repeated`` per cent of them in repeated three-word windows.
    The bounds of a language lie ``width`` times the distance between the
    quartiles outside of these, taken over the distinct texts that pass the base
    rules, so that a text with many copies does not narrow them.
    Adds bits, lower, upper and kept.  A missing text has no words and fails.
    """
    measured = stored(measure(docs, kneser_ney(count_grams(docs, min_words, max_repeated))).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))),
        "text-measures")
    quartiles = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    passing = measured.where("not base_failed").select(F.col("lang").alias("_lang"), "bits")
    # Equal texts of a language have equal bits.  Copies leave the quartiles of the distinct texts alone; the model knows
    # a text with many copies better than others, so the quartiles of all rows count too where they lie further out.
    all_texts = passing.groupBy("_lang").agg(quartiles.alias("all"))
    spread = width * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD))
    bands = stored(passing.distinct().groupBy("_lang").agg(quartiles.alias("q")).join(all_texts, "_lang").select(
        "_lang", (F.least(F.col("q")[0], F.col("all")[0]) - spread).alias("lower"),
        (F.greatest(F.col("q")[1], F.col("all")[1]) + spread).alias("upper")), "perplexity-bands")
    return (measured.join(bands, measured["lang"] == bands["_lang"], "left").drop("_lang")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("bits").between(F.col("lower"), F.col("upper")), F.lit(False))))
