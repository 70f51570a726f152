"""The corpus pipeline, and operators on tables that once gave silently wrong results."""

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from gannet.llm import token_counts, weak_labels
from gannet.llm.decontamination import drop_contaminated
from gannet.llm.ngram_join import drop_near_duplicates
from gannet.llm.perplexity import judge_documents
from gannet.llm.token_counts import vocabulary_file
from gannet.llm.weak_labels import score_quality


def prose(seed, n, letters="abcdefghij"):
    """Made-up words of one alphabet."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n))


def test_ids_of_any_whole_type_are_removed(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(1, text), (2, text), (3, prose(2, 40))], "doc_id int, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 3]
    items = spark.createDataFrame([(1, " ".join(text.split()[5:20]))], "item_id long, text string")
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [3]


@pytest.mark.parametrize("copies", [6, 25, 80])
def test_copies_of_one_text_do_not_reject_a_language(spark, copies):
    texts = [prose(k, 120) for k in range(20)] + [prose(99, 120)] * copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("xx"))
    assert judge_documents(docs).where("kept").count() == 20 + copies


def test_a_small_share_is_not_rounded_to_nothing(spark, monkeypatch):
    """A sample of one in two million documents, as if there were billions of them, still has some."""
    sampled = []
    fit = weak_labels.fit_scorer
    monkeypatch.setattr(weak_labels, "fit_scorer", lambda text, feature, value, good: sampled.append(len(good)) or fit(
        text, feature, value, good))
    monkeypatch.setattr(weak_labels, "SAMPLE_DOCUMENTS", 2)
    docs = spark.range(4_000_000).select(F.col("id").alias("doc_id"), F.lit("a few plain words").alias("text"))
    score_quality(docs)
    assert 0 < sampled[0] < 12


def test_long_runs_of_white_space_are_counted(spark, monkeypatch):
    text = "word" + " " * 1_000_000 + "word\n" + "\n" * 300_000
    counted = token_counts.count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary_file())
    assert counted.agg(F.sum("n_bytes")).first()[0] == len(text)
    # Short runs through the same path give what the tokenizer itself gives.
    with open(vocabulary_file(), "rb") as file:
        encoding, whole, _ = token_counts._encoding(file.read())
    monkeypatch.setattr(token_counts, "LONG_SPACE", token_counts.re.compile(r"[\s]{3,}"))
    for sample in ("a   b", "a \n\n b", "   ", "a    \n", "\n\n\nx", "a \t\t\tb   c", "no runs at all"):
        assert token_counts.encode_text(encoding, whole, sample) == encoding.encode_ordinary(sample)
    assert isinstance(encoding, tiktoken.Encoding)


def test_pipeline_runs_on_its_own_output(spark, tmp_path):
    """Two made-up languages, copies, a leak, rows without a text and extra columns that operators use themselves."""
    rows = [(i, prose(i, 90, "abcdefgh" if i % 2 else "rstuvwxy"), None if i % 5 == 0 else ("odd" if i % 2 else "even"), f"s{i % 3}", 1)
            for i in range(60)]
    leak = " ".join(rows[7][1].split()[10:30])
    rows += [(100, rows[3][1], "odd", "s0", 1), (101, None, "odd", "s0", 1), (102, "12 34", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"score": F.lit("mine"), "lang_pred": F.lit("mine"), "extra": F.col("doc_id")})
    docs.write.parquet(str(tmp_path / "first" / "documents.parquet"))
    for folder in ("first", "second"):
        spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path / "first"))
    assert mixed.columns == [*docs.columns, "copy"]
    kept = {r.doc_id: r for r in mixed.collect()}
    assert kept and not {7, 101, 102} & set(kept) and len({3, 100} & set(kept)) <= 1
    # Missing languages are filled with the predicted ones; the columns of other names are untouched.
    assert all(r.lang == ("odd" if i % 2 else "even") for i, r in kept.items() if i < 100)
    assert all(r.score == r.lang_pred == "mine" and r.extra == i for i, r in kept.items())
    mixed.write.parquet(str(tmp_path / "second" / "documents.parquet"))
    again = corpus_pipeline.run(spark, str(tmp_path / "second"))
    assert again.columns == mixed.columns and {r.doc_id for r in again.collect()} <= set(kept)
