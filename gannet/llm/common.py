"""Table helpers shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.session import fresh_path, work_root

# Runs of characters other than space and the controls from tab to carriage return.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Bits of the filters that keep rows without a partner out of a shuffle.
FILTER_BITS = 24


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The copy cuts lineage, survives a lost executor, and gives later joins the
    true size of the table, so that only tables under Spark's broadcast limit
    are broadcast and skewed joins can be split.
    """
    spark = df.sparkSession
    path = fresh_path(work_root(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def same_key(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Join condition on pairs of columns in which null equals null."""
    condition = F.lit(True)
    for mine, theirs in keys.items():
        condition = condition & left[mine].eqNullSafe(right[theirs])
    return condition


def key_bits(keys: DataFrame, column: str) -> DataFrame:
    """One-hash Bloom filter of the 64-bit keys in ``column``: word, bits.

    It has 262,144 rows at most, however many keys there are.  A fuller filter
    lets more other keys through, never fewer of its own.
    """
    slot = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return (keys.select(F.shiftright(slot, 6).alias("word"),
                        F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def flag_known(df: DataFrame, column: str, bits: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false only where the 64-bit key in ``column`` is surely not in the filter."""
    found = F.broadcast(bits.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    word = F.shiftright(F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)), 6)
    bit = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), F.col(column).bitwiseAND(F.lit(63)).cast("int"))
    return (df.withColumn("_at", word).join(found, F.col("_at") == F.col("_word"), "left")
            .withColumn(flag, F.coalesce(bit == 1, F.lit(False))).drop("_at", "_word", "_bits"))


def split_listed(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that are surely not listed, and the rest; both with ``_text_hash``.

    ``listed`` names documents by ``_id`` and ``_hash`` of their text.  Only the
    rest has to be shuffled to meet the list.
    """
    bits = stored(key_bits(listed.select(F.xxhash64("_id", "_hash").alias("key")), "key"), "listed-bits")
    # Lists name documents by long ids, and a hash depends on the type.
    keyed = docs.withColumn("_text_hash", F.xxhash64("text")).withColumn(
        "_key", F.xxhash64(F.col("doc_id").cast("long"), "_text_hash"))
    flagged = flag_known(keyed, "_key", bits, "_listed").drop("_key")
    return flagged.where("not _listed").drop("_listed"), flagged.where("_listed").drop("_listed")


def drop_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents that ``listed`` (``_id``, ``_hash`` of the text) does not name."""
    others, rest = split_listed(docs, listed)
    kept = rest.join(listed, same_key(rest, listed, {"doc_id": "_id", "_text_hash": "_hash"}), "left_anti")
    return others.unionByName(kept).drop("_text_hash")

