"""Language identification by cross-parsing with suffix automata.

For each language a suffix automaton is built over words of labelled text; it
recognises every piece of those words.  A text is then parsed with each
automaton: the longest piece that matches at the current place is one phrase,
and parsing goes on behind it.  The language that explains the text with the
fewest phrases per character wins.

Phrases end with their word, so a word has the same phrases wherever it
stands.  Each task parses a word once and remembers the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gannet.llm.words import SPACED, byte_class, read_words, slices

UNKNOWN = "und"
# Bounds of the training sample: documents of a language (expected number), and characters of its
# most frequent distinct words that the automaton covers.
SAMPLE_DOCUMENTS = 400
VOCABULARY_CHARS = 60_000
# Words whose phrases a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

# Digits and ASCII punctuation separate words here, like white space.
LETTERS = SPACED & byte_class([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class SuffixAutomaton:
    """Recognises every substring of a list of words."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        link, length = [-1], [0]
        for word in words:
            last = 0
            for c in word:
                last = self._add(last, c, link, length)

    def _add(self, last: int, c: str, link: list[int], length: list[int]) -> int:
        nxt = self.next

        def clone(p: int, q: int) -> int:
            copy = len(nxt)
            nxt.append(dict(nxt[q]))
            link.append(link[q])
            length.append(length[p] + 1)
            link[q] = copy
            while p >= 0 and nxt[p].get(c) == q:
                nxt[p][c] = copy
                p = link[p]
            return copy

        if c in nxt[last]:  # another word began like this one
            q = nxt[last][c]
            return q if length[q] == length[last] + 1 else clone(last, q)
        state = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in nxt[p]:
            nxt[p][c] = state
            p = link[p]
        if p >= 0:
            q = nxt[p][c]
            link[state] = q if length[q] == length[p] + 1 else clone(p, q)
        return state

    def phrases(self, word: str) -> int:
        """Number of longest matches that the word falls into; an unknown character is a phrase."""
        nxt, state, count = self.next, 0, 1
        for c in word:
            if c in nxt[state]:
                state = nxt[state][c]
            else:
                count += state != 0
                state = nxt[0].get(c, 0)
                count += state == 0
        return count - (state == 0)


def learn_languages(labelled: DataFrame, seed: int = 7) -> dict[str, SuffixAutomaton]:
    """One automaton per value of ``lang``, from a sample of its texts that is bounded whatever the table's size.

    Automata cover equal amounts of text, the most frequent words of each
    language first, so that phrase counts compare fairly.  Rows without a text
    or a language are passed over.  ``labelled`` needs doc_id, text and lang.
    """
    often = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    known = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    # One row a language, as there is one automaton a language in every task later.
    sizes = F.broadcast(known.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_size")))
    # Every row draws for itself, copies of a text too, so that no texts meet in one task to be ranked.
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / F.lit(1 << 40)
    sample = (known.join(sizes, F.col("lang") == F.col("_lang"))
              .where(draw * F.col("_size") < SAMPLE_DOCUMENTS)
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
              .groupBy("lang", "word").count()
              .withColumn("_rank", F.row_number().over(often)).where(F.col("_rank") <= VOCABULARY_CHARS).toPandas())
    learned = {}
    for lang, rows in sample.groupby("lang"):
        words = rows.sort_values(["count", "word"], ascending=[False, True])["word"]
        learned[lang] = SuffixAutomaton(words[words.str.len().cumsum() <= VOCABULARY_CHARS].tolist())
    return learned


def predict_language(docs: DataFrame, learned: dict[str, SuffixAutomaton], columns: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the named columns of ``docs``.

    ``score`` is the share of phrases that the winner saves against the next
    language: 0 for a tie (the first name in order wins), towards 1 for a
    clear case.  A text that is missing or has no letter is ``und`` with score
    0; so is every text when no language was learned.
    """
    names = sorted(learned)

    def count_phrases(words: list[str]) -> np.ndarray:
        return np.array([[learned[n].phrases(w) for n in names] for w in words], np.int32).reshape(-1, len(names))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pd.Index([], dtype=np.uint64)
        phrases = np.zeros((0, len(names)), np.int32)
        for texts in columns:
            lang, score = [], []
            for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
                words = read_words(batch.column("text"), LETTERS, fold_case=False)
                distinct, first, at = np.unique(words.hash, return_index=True, return_inverse=True)
                place = known.get_indexer(distinct)
                new = np.flatnonzero(place < 0)
                spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
                counted = count_phrases([words.data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans])
                table = np.zeros((len(distinct), len(names)), np.int32)
                table[place >= 0] = phrases[place[place >= 0]]
                table[new] = counted
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known, phrases = known[:0], phrases[:0]
                known, phrases = known.append(pd.Index(distinct[new])), np.concatenate([phrases, counted])
                text = words.text_of_word()
                total = np.stack([np.bincount(text, column[at], batch.num_rows) for column in table.T], axis=1)
                ranked = np.sort(total, axis=1)
                score.append(1 - ranked[:, 0] / np.maximum(ranked[:, min(1, len(names) - 1)], 1))
                lang.append(np.where(ranked[:, -1] > 0, np.array(names, object)[total.argmin(axis=1)], None))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([[], *lang]), pa.string()),
                                              pa.array(np.concatenate([[], *score]), pa.float64())], ["lang", "score"])

    if not names:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Only the text goes to Python; the other columns wait beside it.
    found = F.when(has_letter(F.col("text")), predict(F.lower("text")))
    return docs.select(*columns, F.coalesce(found["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                       F.when(found["lang"].isNull(), 0.0).otherwise(found["score"]).alias("score"))


def keep_known_languages(docs: DataFrame, learned: dict[str, SuffixAutomaton]) -> DataFrame:
    """The documents whose text has a language, with ``lang`` filled in where it was missing.

    Texts that are missing or have no letter go.  All other columns stay as they are.
    """
    # Chosen before the prediction: a filter on its result would make Spark predict twice.
    docs = docs.where(has_letter(F.col("text")))
    if not learned:
        return docs
    # Columns get other names for the time being, so that none can clash with those of the prediction.
    names = {c: c if c == "text" else f"_column_{i}" for i, c in enumerate(docs.columns)}
    known = predict_language(docs.toDF(*names.values()), learned, list(names.values()))
    return known.select(*[(F.coalesce(name, "lang_pred") if c == "lang" else F.col(name)).alias(c) for c, name in names.items()])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the share of documents that training must not see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
