"""Clean a document corpus and mix it for training.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept, and its result is written as Parquet before the next one reads
it, so a lost executor or a failed step costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.llm.common import read_documents, stored
from gannet.llm.decontamination import drop_contaminated
from gannet.llm.language import keep_known_languages, learn_languages
from gannet.llm.lines import remove_repeated_chunks
from gannet.llm.mixing import emit_mix, mix_sources
from gannet.llm.ngram_join import drop_near_duplicates
from gannet.llm.queries import SOURCE_WEIGHTS


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: without a text, or without a letter in it."""
    return keep_known_languages(docs, learn_languages(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; a document of which nothing is left goes."""
    cleaned = remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.where("size(_removed_lines) = 0 or text rlike '[^ \\t-\\r]'").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return emit_mix(mix_sources(docs, SOURCE_WEIGHTS), docs.columns)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mixed corpus."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
