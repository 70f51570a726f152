"""Remove passages of several lines that the corpus holds more than once.

Line hashes are combined by a rolling hash over two neighbouring lines.  A
boundary lies where that rolling hash occurs less often in the corpus than one
of the two lines (some copies of a passage begin or end there, so that all are
cut there), where it is a multiple of
``boundary_every`` (so that long stretches are cut alike wherever they begin),
and around every line that is a whole passage by itself.
Both depend on the lines around a boundary alone, so text inserted before a
passage does not shift its chunks.  Chunks found again are compared by their
text, and all but the first occurrence are removed, unless they stand alone as
short pieces: a common line stays inside the first copy of a passage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gannet.llm.common import flag_known, key_bits, same_key, split_listed, stored
from gannet.llm.mixing import word_count


def repeated_chunks(docs: DataFrame, min_words: int = 50, boundary_every: int = 2) -> DataFrame:
    """Chunks of lines that occur again after their first occurrence.

    A stretch of repeated lines counts when it has ``min_words`` words at
    least; shorter boilerplate, such as a common single line, stays.  Returns
    doc_id, _text_hash (identify the document), first_line and n_lines of each
    chunk to remove, and n_words.
    """
    lines = (docs.where(F.col("text").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("_text_hash"), F.split("text", "\n").alias("_lines"))
             .select("doc_id", "_text_hash", F.posexplode(F.transform(
                 "_lines", lambda line, i: F.struct(
                     line.alias("line"), F.xxhash64(line).alias("own"),
                     F.when(i + 1 < F.size("_lines"), F.xxhash64(line, F.get(F.col("_lines"), i + 1)))
                     .alias("pair")))).alias("at", "_x"))
             .select("doc_id", "_text_hash", "at", "_x.*"))
    repeated = stored(lines.select(F.explode(F.array("own", "pair")).alias("_key"))
                      .where("_key is not null").groupBy("_key").agg(F.count("*").alias("_times")).where("_times > 1"), "repeated-lines")

    # Lines that surely occur once leave before their text is shuffled.
    bits = stored(key_bits(repeated, "_key"), "repeated-bits")
    lines = flag_known(lines, "own", bits, "_again").where("_again").drop("_again")
    again = lines.join(repeated, lines["own"] == repeated["_key"]).drop("_key")
    pairs = repeated.withColumnsRenamed({"_key": "_pair", "_times": "_pair_times"})
    again = again.join(pairs, again["pair"] == pairs["_pair"], "left")

    # A new chunk begins unless the line before is repeated too, together with this one.
    document = Window.partitionBy("doc_id", "_text_hash").orderBy("at")
    joined = (F.lag("at").over(document) == F.col("at") - 1) & F.lag(F.col("_pair").isNotNull()).over(document)
    cut = ((F.pmod(F.lag("pair").over(document), F.lit(boundary_every)) == 0)
           | (F.lag("_pair_times").over(document) < F.greatest("_times", F.lag("_times").over(document)))
           | (F.greatest("words", F.lag("words").over(document)) >= min_words))
    marked = (again.withColumn("words", word_count("line"))
              .repartition("doc_id", "_text_hash").dropDuplicates(["doc_id", "_text_hash", "at"])
              .withColumn("_new_run", F.when(joined, 0).otherwise(1))
              .withColumn("_new_chunk", F.when(joined & ~cut, 0).otherwise(1))
              .withColumn("_run", F.sum("_new_run").over(document))
              .withColumn("_chunk", F.sum("_new_chunk").over(document)))
    chunks = (marked.groupBy("doc_id", "_text_hash", "_run", "_chunk")
              .agg(F.min("at").alias("first_line"), F.count("*").alias("n_lines"), F.sum("words").alias("n_words"),
                   F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "line"))),
                                            lambda x: x["line"]), "\n").alias("chunk")))
    run = Window.partitionBy("doc_id", "_text_hash", "_run")
    chunks = stored(chunks.withColumn("_run_words", F.sum("n_words").over(run))
                    .where(F.col("_run_words") >= min_words).drop("_run", "_chunk", "_run_words"), "line-chunks")

    place = F.struct("doc_id", "_text_hash", "first_line")
    first = stored(chunks.groupBy("chunk").agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
                   .where("_n > 1").select(F.col("chunk").alias("_same"), "_first"), "first-chunks")
    # Equality of the text itself, not of a hash, decides.
    found = (chunks.join(first, chunks["chunk"] == first["_same"])
             .where(~place.eqNullSafe(F.col("_first")))
             .select("doc_id", "_text_hash", "first_line", "n_lines", "n_words"))
    in_order = Window.partitionBy("doc_id", "_text_hash").orderBy("first_line")
    follows = F.lag(F.col("first_line") + F.col("n_lines")).over(in_order) == F.col("first_line")
    stretch = Window.partitionBy("doc_id", "_text_hash", "_stretch")
    return (found.withColumn("_begins", F.when(follows, 0).otherwise(1))
            .withColumn("_stretch", F.sum("_begins").over(in_order))
            .withColumn("_stretch_words", F.sum("n_words").over(stretch))
            .where(F.col("_stretch_words") >= min_words).drop("_begins", "_stretch", "_stretch_words"))


def remove_repeated_chunks(docs: DataFrame, min_words: int = 50, boundary_every: int = 2) -> DataFrame:
    """The documents without the passages that an earlier document, or the text before, already has.

    ``docs`` needs doc_id and text; its other columns are kept.  Added are
    ``_removed_lines`` (line numbers from 0, in order; empty for an untouched text)
    and ``_removed_words``.  The first occurrence by doc_id stays (a missing
    doc_id sorts first).  Rows with the same doc_id and text count as one
    document.  A missing or empty text stays as it is, and a text of which
    every line is removed becomes empty.
    """
    found = repeated_chunks(docs, min_words, boundary_every)
    gone = stored(found.groupBy("doc_id", "_text_hash").agg(
        F.sort_array(F.flatten(F.collect_list(F.sequence(
            F.col("first_line").cast("long"), F.col("first_line") + F.col("n_lines") - 1)))).alias("_removed_lines"),
        F.sum("n_words").alias("_removed_words"))
        .withColumnsRenamed({"doc_id": "_id", "_text_hash": "_hash"}), "removed-lines")
    untouched, touched = split_listed(docs, gone)
    lines = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines) - F.lit(1).cast("long")), F.col("_removed_lines"))
    text = F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(lines, i.cast("int"))), "\n"))
    touched = (touched.join(gone, same_key(touched, gone, {"doc_id": "_id", "_text_hash": "_hash"}), "left")
               .withColumn("text", text).drop("_id", "_hash"))
    return (touched.unionByName(untouched, allowMissingColumns=True)
            .withColumn("_removed_lines", F.coalesce("_removed_lines", F.array().cast("array<bigint>")))
            .withColumn("_removed_words", F.coalesce("_removed_words", F.lit(0).cast("long")))
            .drop("_text_hash"))
