"""The operators applied to whole ``documents`` tables with production parameters.

Every function takes (spark, tables_dir), where tables_dir holds one Parquet
table per name, and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.llm.alignment import add_link_strength, align_tokens
from gannet.llm.common import read_documents
from gannet.llm.context_tree import score_texts
from gannet.llm.decontamination import benchmark_hits
from gannet.llm.hard_negatives import mine_negatives
from gannet.llm.language import held_out, learn_languages, predict_language
from gannet.llm.lines import remove_repeated_chunks
from gannet.llm.mixing import mix_sources
from gannet.llm.ngram_join import near_duplicates
from gannet.llm.perplexity import judge_documents
from gannet.llm.segment_search import nearest
from gannet.llm.token_counts import count_tokens, vocabulary_file
from gannet.llm.weak_labels import score_quality

# One fold of so many is held out when languages and likelihoods are learned.
LANGUAGE_FOLDS = 5
LIKELIHOOD_FOLDS = 7
# Weights that sources take in turn, in code-point order.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, by source weight."""
    return (mix_sources(read_documents(spark, tables_dir), SOURCE_WEIGHTS)
            .select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                    F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"),
                    F.col("_copies").alias("copies")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages it repeats, and the lines that went."""
    return (remove_repeated_chunks(read_documents(spark, tables_dir))
            .select("doc_id", "text", F.size("_removed_lines").cast("long").alias("n_removed_lines"),
                    F.col("_removed_words").alias("n_removed_words"),
                    F.col("_removed_lines").alias("removed_lines")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents against the benchmark: words inside benchmark passages and the items they come from."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return (benchmark_hits(read_documents(spark, tables_dir), items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles, directly or through others."""
    return near_duplicates(read_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from the documents outside the held-out fifth."""
    docs = read_documents(spark, tables_dir).withColumn("held_out", held_out(F.col("doc_id"), LANGUAGE_FOLDS, 0))
    return predict_language(docs, learn_languages(docs.where("not held_out")), ["doc_id", "held_out"])


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document under a byte-level vocabulary."""
    return count_tokens(read_documents(spark, tables_dir), vocabulary_file())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristics without labels."""
    return score_quality(read_documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects of every text and whether rules and perplexity keep it."""
    return judge_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits",
        "lower", "upper")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text under a context tree, learned outside the held-out seventh, and a baseline."""
    docs = read_documents(spark, tables_dir).withColumn("trains", ~held_out(F.col("doc_id"), LIKELIHOOD_FOLDS, 2))
    return score_texts(docs).withColumn("held_out", ~F.col("trains")).drop("trains")


def whole_number_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table with every component times 256 and rounded down, so that scores are exact."""
    components = F.transform("embedding", lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    return (spark.read.parquet(f"{tables_dir}/embeddings.parquet")
            .select("vec_id", "label", components.alias("vector")))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, where every seventh carries a wrong label."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    mined = mine_negatives(whole_number_vectors(spark, tables_dir).withColumn("label", noisy), F.col("vec_id") % 50 == 0)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias(
        "positive_score"), F.col("negative_score").cast("long").alias("negative_score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    found = nearest(whole_number_vectors(spark, tables_dir), F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every text, and how well their tokens correspond."""
    aligned = align_tokens(read_documents(spark, tables_dir), vocabulary_file(name="byte_bpe_50k.json"),
                           vocabulary_file(name="piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return add_link_strength(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
