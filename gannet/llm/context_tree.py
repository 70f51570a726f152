"""Score texts with a context tree over bytes.

A word is spelled byte by byte, and a byte is eight binary decisions.  For
every decision there is a tree of contexts: no byte before it, one byte, two,
and so on up to ``DEPTH`` within the word.  Each context has a
Krichevsky-Trofimov estimate from its counts, and context-tree weighting mixes
the estimates of all depths: a node counts for half as a leaf and for half as
the product of the deeper contexts, so that depth is used where the training
text supports it.

Spark counts the byte n-grams and the words of all training documents.  The
word counts give a unigram baseline for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import stored
from gannet.llm.ngram_join import _pack, _unpack
from gannet.llm.spelling import word_grams
from gannet.llm.words import SPACED, read_words, slices

DEPTH = 4
# Rare words of documents that one task looks up at a time.
WORDS_PER_PART = 4_000_000
# A word with more than this share of all words is frequent; there are at most 1 / share of them.
FREQUENT_SHARE = 1 / 200_000
WORD, GRAM = 0, 1


def count_units(docs: DataFrame) -> DataFrame:
    """How often all and the training documents hold each word (by hash) and byte n-gram: kind, unit, n, trained."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = read_words(batch.column("text"), SPACED)
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(bool)[words.text_of_word()]
            unit, first, at = np.unique(words.hash, return_index=True, return_inverse=True)
            n, trained = np.bincount(at, minlength=len(unit)), np.bincount(at[trains], minlength=len(unit))
            word, code = word_grams(words.data, words.start[first], words.end[first], DEPTH + 1)
            codes, at = np.unique(code, return_inverse=True)
            for kind, values, counts in ((WORD, unit, (n, trained)),
                                         (GRAM, codes, [np.bincount(at, x[word], minlength=len(codes)) for x in (n, trained)])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), kind, np.int32)), pa.array(values.view(np.int64)),
                     *[pa.array(x.astype(np.int64)) for x in counts]], ["kind", "unit", "n", "trained"])

    return (docs.select("text", "trains").mapInArrow(count, "kind int, unit bigint, n bigint, trained bigint")
            .groupBy("kind", "unit").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")))


_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)).astype(float) - math.log(math.pi)


def weigh_contexts(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each n-gram's last byte after the bytes before it, all depths mixed.

    ``counts`` may be 0 for n-grams that only other documents hold.
    """
    log_p = np.zeros(len(codes))
    byte, before = codes & np.uint64(255), codes >> np.uint64(8)
    for bit in range(8):
        decided = (byte | np.uint64(256)) >> np.uint64(8 - bit)
        one = (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1
        levels = []
        for depth in range(DEPTH + 1):
            context = before & np.uint64((1 << 8 * depth) - 1)
            node, first, at = np.unique((context << np.uint64(9)) | decided, return_index=True, return_inverse=True)
            ones, total = np.bincount(at, counts * one, len(node)), np.bincount(at, counts, len(node))
            levels.append((at, first, total - ones, ones))
        # From the deepest contexts up: the weighted probability of a node and its share as a leaf.
        weighted, leaf = _log_kt(*levels[-1][2:]), []
        for depth in range(DEPTH - 1, -1, -1):
            at, _, zeros, ones = levels[depth]
            below = np.bincount(at[levels[depth + 1][1]], weighted, len(zeros))
            own = _log_kt(zeros, ones)
            weighted = np.logaddexp(own, below) - math.log(2)
            leaf.append(np.exp(own - math.log(2) - weighted))
        p = None
        for depth in range(DEPTH, -1, -1):
            at, _, zeros, ones = levels[depth]
            own = ((ones + 0.5) / (zeros + ones + 1))[at]
            p = own if p is None else leaf[DEPTH - 1 - depth][at] * own + (1 - leaf[DEPTH - 1 - depth][at]) * p
        log_p += np.log10(np.where(one, p, 1 - p))
    return log_p


def _sorted_arrays(rows, key: str, *values: np.ndarray) -> list[np.ndarray]:
    keys = rows[key].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *[v[order] for v in values]]


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document: doc_id, trains, n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` needs doc_id, text and trains (whether the models may learn from
    it).  The tokens of a text are its words, separated by ASCII white space
    with A-Z in lower case, and one end; a missing text has only the end.
    ``score`` is the log10 probability of these tokens: of going on or ending,
    and of each word's spelling.  ``base_score`` adds one to the count of each
    token in the training documents.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    units = stored(count_units(docs), "unit-counts")
    words = units.where(F.col("kind") == WORD)
    ends = docs.where("trains").count()
    total = words.agg(F.sum("n"), F.sum("trained"), F.sum((F.col("trained") > 0).cast("long"))).first()
    all_words, trained, distinct = (x or 0 for x in total)
    tokens, kinds = trained + ends, distinct + (ends > 0)

    grams = units.where(F.col("kind") == GRAM).select("unit", "trained").toPandas()
    gram_log_p = weigh_contexts(grams["unit"].to_numpy(np.int64).view(np.uint64), grams["trained"].to_numpy(float))
    gram_key, gram_log_p = _sorted_arrays(grams, "unit", gram_log_p)
    often = words.where(F.col("n") > all_words * FREQUENT_SHARE).select("unit", "trained").toPandas()
    often_key, often_count = _sorted_arrays(often, "unit", often["trained"].to_numpy(np.int64))
    parts = max(16, all_words // (2 * WORDS_PER_PART))
    go_on, stop = math.log10((trained + 0.5) / (tokens + 1)), math.log10((ends + 0.5) / (tokens + 1))
    floor = math.log10(tokens + kinds + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = read_words(batch.column("text"), SPACED)
            text, n = words.text_of_word(), words.counts()
            unit, first, at = np.unique(words.hash, return_index=True, return_inverse=True)
            word, code = word_grams(words.data, words.start[first], words.end[first], DEPTH + 1)
            spelled = np.bincount(word, gram_log_p[np.searchsorted(gram_key, code)], len(unit)) if len(unit) else np.zeros(0)
            place = np.minimum(np.searchsorted(often_key, unit), max(len(often_key) - 1, 0))
            frequent = often_key[place] == unit if len(often_key) else np.zeros(len(unit), bool)
            count = np.where(frequent, often_count[place], 0) if len(often_key) else np.zeros(len(unit), np.int64)
            near, rows = frequent[at], batch.column("row").to_numpy()
            doc = [pa.array(n.astype(np.int64) + 1),
                   pa.array(np.bincount(text, count[at] > 0, batch.num_rows).astype(np.int64) + (ends > 0)),
                   pa.array(np.bincount(text, np.where(near, np.log10(count[at] + 1.0), 0), batch.num_rows)
                            + math.log10(ends + 1) - (n + 1) * floor),
                   pa.array(np.bincount(text, spelled[at] + go_on, batch.num_rows) + stop)]
            names = ["row", "doc_id", "trains", "n_tokens", "n_known", "base", "score"]
            packed = ["part", "sets", "sizes", "counts", "grams"]
            yield _union([batch.column("row"), batch.column("doc_id"), batch.column("trains"), *doc], names, packed)
            if not near.all():
                far = ~near
                bundle = _pack((words.hash[far] % np.uint64(parts)).astype(np.int64), rows[text[far]],
                               np.zeros(far.sum(), np.int32), words.hash[far])
                yield _union(bundle.columns, packed, names)

    both = stored(docs.mapInArrow(score, ", ".join(f"{f.name} {f.type}" for f in _Fields)), "scored-documents")

    def look_up(documents: pa.Table, counted: pa.Table) -> pa.Table:
        if not documents.num_rows:  # no document has a rare word of this part
            return pa.table({"of_row": pa.array([], pa.int64()), "known": pa.array([], pa.int64()),
                             "more": pa.array([], pa.float64())})
        rows, _, words = _unpack(documents)
        key = counted.column("unit").to_numpy().view(np.uint64)
        order = np.argsort(key)
        count = counted.column("trained").to_numpy()[order][np.searchsorted(key[order], words)]
        row, at = np.unique(rows, return_inverse=True)
        return pa.table({"of_row": row, "known": np.bincount(at, count > 0, len(row)).astype(np.int64),
                         "more": np.bincount(at, np.log10(count + 1.0), len(row))})

    part = F.expr(f"cast(pmod(pmod(unit, {parts}) + if(unit < 0, {pow(2, 64, parts)}, 0), {parts}) as bigint)")
    rare = (both.where("part is not null").select("part", "sets", "sizes", "counts", "grams").groupBy("part")
            .cogroup(words.select(part.alias("part"), "unit", "trained").groupBy("part"))
            .applyInArrow(look_up, "of_row bigint, known bigint, more double")
            .groupBy("of_row").agg(F.sum("known").alias("known"), F.sum("more").alias("more")))
    scored = both.where("row is not null")
    return (scored.join(rare, scored["row"] == rare["of_row"], "left")
            .select("doc_id", "trains", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score"))


class _Field:
    def __init__(self, name: str, kind: str, arrow: pa.DataType):
        self.name, self.type, self.arrow = name, kind, arrow


# One pass over the documents yields two kinds of rows: a document's own figures, and its rare words in bundles.
_Fields = [_Field("row", "bigint", pa.int64()), _Field("doc_id", "bigint", pa.int64()), _Field("trains", "boolean", pa.bool_()),
           _Field("n_tokens", "bigint", pa.int64()), _Field("n_known", "bigint", pa.int64()),
           _Field("base", "double", pa.float64()), _Field("score", "double", pa.float64()),
           _Field("part", "bigint", pa.int64()), *[_Field(x, "binary", pa.binary()) for x in ("sets", "sizes", "counts", "grams")]]


def _union(columns: list, names: list[str], missing: list[str]) -> pa.RecordBatch:
    """A batch with all fields, of which ``missing`` are null."""
    given = dict(zip(names, columns))
    n = len(columns[0])
    return pa.RecordBatch.from_arrays([given[f.name] if f.name in given else pa.nulls(n, f.arrow) for f in _Fields],
                                      [f.name for f in _Fields])
