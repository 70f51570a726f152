"""Find documents that hold passages of benchmark items.

Every item is cut into windows of consecutive words, and a document is hit
where a whole window occurs.  Comparing all windows with all positions is
avoided by a prefix filter: each window is a set of short shingles, a document
that contains the window contains every one of them, and so one shingle is
enough to find it.  Shingles are ordered by how rare they are in the
documents, and the rarest of each window is its key.  A match of a key fixes
where the window would begin; windows that would reach over an end of the text
are dropped, and the rest are compared word by word.

Documents are never shuffled whole: a pass over them emits only the places
where a key occurs, with the few words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gannet.llm.common import FILTER_BITS, drop_listed, key_bits, same_key, stored
from gannet.llm.words import PLAIN, Words, read_words, slices, windows

SHINGLE = 3


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Bloom filter of 64-bit keys as an array: 2 MB at any number of keys."""
    rows = key_bits(keys, column).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _words_between(words: Words, low: int, high: int) -> str:
    parts = [words.data[words.start[i]:words.end[i]].tobytes() for i in range(low, high)]
    # bytes.lower() touches A-Z only.
    return b" ".join(parts).lower().decode("utf-8", "replace")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """The windows of every item: item_id, window (its words), n_words, shingles (hashes by position)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = read_words(batch.column("text"), PLAIN)
            by_length = {n: dict(zip(*(a.tolist() for a in windows(words, n)))) for n in range(1, SHINGLE + 1)}
            rows = []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                low, high = int(words.first[i]), int(words.first[i + 1])
                length = min(size, high - low)
                if length:
                    n = min(SHINGLE, length)
                    rows += [(item, _words_between(words, at, at + length), length,
                              [by_length[n][k] for k in range(at, at + length - n + 1)])
                             for at in range(low, high - length + 1)]
            columns = list(zip(*rows)) or [(), (), (), ()]
            shingles = pa.array([np.array(x, np.uint64).view(np.int64) for x in columns[3]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.int32()), shingles],
                                             ["item_id", "window", "n_words", "shingles"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        cut, "item_id string, window string, n_words int, shingles array<bigint>")


def shingle_counts(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the documents hold each shingle that passes the filter: shingle, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = read_words(batch.column("text"), PLAIN)
            for n in sizes:
                _, hashes = windows(words, n)
                found, times = np.unique(hashes[in_filter(hashes, bits)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["shingle", "n"])

    return (docs.select("text").mapInArrow(count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def key_places(docs: DataFrame, bits: np.ndarray, sizes: list[int], size: int) -> DataFrame:
    """Per document its number of words and the places where a key may occur, with the words around them."""
    schema = ("doc_id bigint, _text_hash bigint, n_words bigint, "
              "places array<struct<shingle: bigint, at: int, before: int, around: string>>")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = read_words(batch.column("text"), PLAIN)
            found = [(at[keep], hashes[keep]) for at, hashes in (windows(words, n) for n in sizes)
                     for keep in [in_filter(hashes, bits)]]
            at = np.concatenate([x[0] for x in found]).astype(np.int64)
            shingle = np.concatenate([x[1] for x in found])
            order = np.argsort(at, kind="stable")
            at, shingle = at[order], shingle[order]
            text = np.searchsorted(words.first, at, side="right") - 1
            low = np.maximum(words.first[text], at - size + 1)
            high = np.minimum(words.first[text + 1], at + size)
            around = [_words_between(words, a, b) for a, b in zip(low.tolist(), high.tolist())]
            places = pa.StructArray.from_arrays(
                [pa.array(shingle.view(np.int64)), pa.array((at - words.first[text]).astype(np.int32)),
                 pa.array((at - low).astype(np.int32)), pa.array(around, pa.string())],
                ["shingle", "at", "before", "around"])
            offsets = np.searchsorted(at, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_text_hash"), pa.array(words.counts().astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), places)],
                ["doc_id", "_text_hash", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_text_hash"),
                       "text").mapInArrow(find, schema)


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: the benchmark passages in it.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Words are runs of ASCII letters, digits and non-ASCII
    characters, A-Z in lower case.  An item with fewer than ``size`` words is
    one window; an item without words never occurs.  Returns one row per input
    row: doc_id, _text_hash (of the text), n_words, n_hit (words inside any
    occurring window), spans (first word and length of each occurrence, in
    order) and items (their ids as strings, sorted).  A missing text has no
    words.  An item without an id hits but is not listed.
    """
    cut = stored(item_windows(items, size), "item-windows")
    texts = stored(cut.groupBy("window").agg(F.first("n_words").alias("length"), F.first("shingles").alias("shingles"))
                   .withColumn("window_id", F.monotonically_increasing_id()), "windows")
    shingles = texts.select("window_id", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [r[0] for r in texts.select(F.least(F.lit(SHINGLE), "length")).distinct().collect()]

    # A shingle that no document has rules its window out; the rarest of the others is the key.
    counts = stored(shingle_counts(docs, key_filter(shingles, "shingle"), sizes), "shingle-counts")
    rarest = Window.partitionBy("window_id").orderBy("n", "shingle", "offset")
    keys = (shingles.join(counts, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("_rank", F.row_number().over(rarest)).where("_rank = 1 and n > 0")
            .select("window_id", "offset", F.col("shingle").alias("key")))
    keys = stored(keys.join(texts, "window_id").select("window_id", "offset", "key", "length", "window"), "window-keys")

    places = stored(key_places(docs, key_filter(keys, "key"), sizes, size), "key-places")
    place = places.select("doc_id", "_text_hash", F.explode("places").alias("p")).select("doc_id", "_text_hash", "p.*")
    begin = F.col("before") - F.col("offset")
    around = F.split("around", " ")
    found = (place.join(keys, place["shingle"] == keys["key"])
             .where((begin >= 0) & (begin + F.col("length") <= F.size(around)))
             .where(F.array_join(F.slice(around, begin + 1, F.col("length")), " ") == F.col("window"))
             .select("doc_id", "_text_hash", "window_id",
                     F.struct((F.col("at") - F.col("offset")).alias("first"), "length").alias("span")))
    hits = stored(found.groupBy("doc_id", "_text_hash").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("window_id")).alias("windows")), "benchmark-hits")

    # Documents with the same windows share one list of items.
    named = cut.where(F.col("item_id").isNotNull()).select("item_id", "window").distinct().join(
        texts.select("window", "window_id"), "window").select("item_id", "window_id")
    lists = stored(hits.select("windows").distinct().select("windows", F.explode("windows").alias("window_id"))
                   .join(named, "window_id").groupBy("windows")
                   .agg(F.sort_array(F.collect_set("item_id")).alias("items")), "item-lists")
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["first"] + s["length"]).alias("end"),
            (acc["total"] + F.greatest(F.lit(0), s["first"] + s["length"] - F.greatest(acc["end"], s["first"])))
            .alias("total")), lambda acc: acc["total"])
    per_text = hits.join(lists, "windows", "left").select(
        F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "spans", "items", covered.alias("n_hit"))
    counted = places.drop("places")
    return (counted.join(per_text, same_key(counted, per_text, {"doc_id": "_id", "_text_hash": "_hash"}), "left")
            .select("doc_id", "_text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    hit = stored(benchmark_hits(docs, items, size).where("n_hit > 0")
                 .select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash")).distinct(), "contaminated")
    return drop_listed(docs, hit)
