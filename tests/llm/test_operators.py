"""Operators on small made-up documents, compared with plain Python versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from gannet.llm import ngram_join, weak_labels
from gannet.llm.context_tree import score_texts
from gannet.llm.decontamination import benchmark_hits, drop_contaminated
from gannet.llm.language import SuffixAutomaton, learn_languages, predict_language
from gannet.llm.lines import remove_repeated_chunks
from gannet.llm.mixing import emit_mix, mix_sources
from gannet.llm.perplexity import judge_documents
from gannet.llm.preferences import format_preferences
from gannet.llm.token_counts import count_tokens, vocabulary_file
from gannet.llm.weak_labels import score_quality

# An extra column whose name an operator might use itself must not disturb it.
SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint"


def words(seed, n, size=400):
    rng = np.random.default_rng(seed)
    return [f"w{i}" for i in rng.integers(0, size, n)]


def varied_texts():
    """Made-up texts: copies, near copies, a shared passage, and odd rows."""
    base = words(1, 120, 5000)
    texts = [None, "", " \n\t", "one", "One", "one two three four"]
    for k in range(12):
        near = list(base)
        for at in range(k):
            near[(at * 37 + k) % 120] = f"x{k}"
        texts.append(" ".join(near))
    texts += [" ".join(words(50 + k, 60) + base[:40]) for k in range(4)] + [" ".join(words(9, 3000))] * 2
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], 1) for i, t in enumerate(varied_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_groups(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        return x if parent[x] == x else find(parent[x])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "SETS_PER_BLOCK", block)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == brute_groups(varied_texts())


def test_a_bridge_joins_two_families_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SETS_PER_BLOCK", 10)
    # Made-up texts: the shared beginning alone is near every text of the smaller family, but only near one of the larger.
    shared, tails = [f"s{i}" for i in range(160)], [[f"{x}{i}" for i in range(30)] for x in "ab"]
    large = [shared[:k + 10] + [f"x{k}"] + shared[k + 11:] + tails[0] for k in range(90)]
    small = [shared + tails[1] + [f"y{k}"] for k in range(60)]
    texts = [" ".join(t) for t in [*large, *small, shared, shared + tails[0]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in ngram_join.near_duplicates(docs).collect()} == {0}
    assert {group for _, group in brute_groups(texts).values()} == {0}


def test_probes_are_compared_with_all_sets_that_do_not_probe():
    # The last of many connected probes is the only one near the set that does not probe.
    grams = [[k * 10 + i for i in range(10)] for k in range(20)] + [[*range(900, 910)]] * 2
    links = ngram_join.tree_links([*range(22)], grams, [10] * 22, [0] * 21 + [1], [True] * 21 + [False], 80)
    assert links == [(20, 21)]


def test_no_task_holds_a_whole_group_of_small_families(spark, monkeypatch):
    # Made-up texts: each family shares one half with the family before and one with the next.
    monkeypatch.setattr(ngram_join, "SETS_PER_BLOCK", 10)
    texts = [" ".join(words(k, 60, 5000) + words(k + 1, 60, 5000) + [end] * 2) for k in range(60) for end in "xy"]
    held, links = [], ngram_join._links

    def watched(units, percent):
        held.append(max(r["count"] for r in units.groupBy("unit").count().collect()))
        return links(units, percent)

    monkeypatch.setattr(ngram_join, "_links", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == brute_groups(texts)
    assert len(held) == 2 and max(held) < 50


def test_one_document_of_each_group_stays(docs):
    groups = brute_groups(varied_texts())
    kept = {r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, group) in groups.items() if i == group}


def test_mix_meets_its_targets(docs, empty):
    mixed = mix_sources(docs, [3.0, 1.0, 2.0])
    rows = mixed.collect()
    sizes = sum(r["_size"] for r in rows)
    targets = {r.source: r["_target"] for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * sizes)
    assert all(r["_copies"] <= 2 and r["_target"] <= 2 * r["_source_size"] for r in rows)
    assert emit_mix(mixed, ["doc_id"]).count() == sum(r["_copies"] for r in rows)
    assert {(r.doc_id, r["_copies"]) for r in mix_sources(docs.repartition(5), [3.0, 1.0, 2.0]).collect()} == {
        (r.doc_id, r["_copies"]) for r in rows}
    assert mix_sources(empty, [1.0]).count() == 0


def test_repeated_passage_goes_but_first_and_short_lines_stay(spark, empty):
    passage = "\n".join(" ".join(words(k, 20)) for k in range(4))
    rows = [(1, f"own one\n{passage}\nend one"), (2, f"a\nb\nc\n{passage}"), (3, "own one\nelse"), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: rows[0][1], 2: "a\nb\nc", 3: "own one\nelse", 4: None, 5: ""}
    assert remove_repeated_chunks(empty).count() == 0


def test_passage_goes_whatever_stands_around_its_copies(spark):
    # Made-up passages of two long lines: two copies have the same neighbours, the third has others.
    rows, left = [], {}
    for k in range(0, 120, 6):
        passage = "\n".join(" ".join(words(1000 + k + i, 30, 5000)) for i in range(2))
        rows += [(k, f"before {k}\n{passage}\nafter {k}"), (k + 1, f"before {k}\n{passage}\nafter {k}"), (k + 2, f"else {k}\n{passage}\nend {k}")]
        left[k + 2] = f"else {k}\nend {k}"
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert {k: got[k] for k in left} == left
    assert all(got[k] == text for k, text in rows if k % 6 == 0)


def test_common_line_stays_in_the_first_copy_of_a_passage(spark):
    one, two, three, four = (" ".join(words(2000 + k, 40, 5000)) for k in range(4))
    texts = [f"{one}\nmore\n{two}"] * 2 + [f"{three}\nmore\n{four}"] * 2
    docs = spark.createDataFrame([(k, f"{t}\nown {k}") for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert got == {0: f"{texts[0]}\nown 0", 1: "own 1", 2: f"{texts[2]}\nown 2", 3: "own 3"}


def test_benchmark_windows(spark, empty):
    item = words(3, 14)
    rows = [(1, " ".join(["x"] * 5 + item[2:13] + ["y"])), (2, " ".join(item[:9])), (3, "A, short-ITEM!"), (4, None), (5, "")]
    items = [("i", " ".join(item)), ("j", "short item"), ("k", None), (None, "!!")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, items).collect()}
    assert got == {1: (17, 11, ["i"]), 2: (9, 0, []), 3: (3, 2, ["j"]), 4: (0, 0, []), 5: (0, 0, [])}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 4, 5}
    assert benchmark_hits(empty, items).count() == 0


def test_suffix_automaton_finds_longest_pieces():
    automaton = SuffixAutomaton(["abcab", "bcd"])
    assert [automaton.phrases(w) for w in ("abcab", "cabcd", "zab", "dd", "bcdab")] == [1, 2, 2, 2, 2]


def test_language_is_learned(spark):
    # Invented languages with different letters.
    rows = [(i, " ".join("".join(np.random.default_rng(i * 50 + k).choice(list(letters), 5)) for k in range(50)), lang)
            for i, (lang, letters) in enumerate([("p", "abcde"), ("q", "fghij")] * 10)]
    docs = spark.createDataFrame(rows + [(98, "12 !?", "p"), (99, None, "q")], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in predict_language(docs, learn_languages(docs.where("doc_id < 10")), ["doc_id"]).collect()}
    assert got == {i: lang for i, _, lang in rows} | {98: "und", 99: "und"}


def test_likelihood_baseline(spark):
    texts = [" ".join(words(k, 80, 60)) for k in range(8)] + [None]
    rows = [(i, t, i % 4 != 0) for i, t in enumerate(texts)]
    tokens = {i: (t or "").split() + ["<end>"] for i, t, _ in rows}
    counts = Counter(w for i, _, trains in rows if trains for w in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for r in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, trains boolean")).collect():
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens[r.doc_id]))
        assert r.score < 0


def test_rules_reject_repetition_and_keep_plain_text(spark):
    plain = [(i, " ".join(words(i, 300, 5000)), "en", "a", 1) for i in range(20)]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(
        plain + [(20, "again and again " * 40, "en", "a", 1), (21, None, None, None, None), (22, "#a# b\nc\n#a# b", "en", "a", 1)],
        SCHEMA)).collect()}
    assert all(got[i].kept for i in range(20)) and not any(got[i].kept for i in (20, 21, 22))
    assert (got[22].n_words, got[22].word_chars, got[22].n_symbols, got[22].n_dup_lines, got[22].n_repeat_words) == (5, 9, 4, 1, 0)


def test_perplexity_alone_rejects_symbols_and_shouting(spark):
    # Made-up junk that the base rules pass.
    rows = [(i, " ".join(words(i, 300, 5000)), "en", "a", 1) for i in range(40)]
    rows += [(100 + i, " ".join(w + "***" for w in words(i, 300, 5000)), "en", "a", 1) for i in range(4)]
    rows += [(200 + i, " ".join(w.upper() + "!!" for w in words(i, 300, 5000)), "en", "a", 1) for i in range(4)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id: r.kept for r in got} == {row[0]: row[0] < 100 for row in rows}
    assert judge_documents(spark.createDataFrame(rows[40:44], SCHEMA)).count() == 4


def test_quality_is_learned_without_labels(spark, empty):
    # Made-up junk: every word carries symbols, or the text shouts.
    rows = [(i, " ".join(words(i, 200, 5000)), None, None, 1) for i in range(60)]
    rows += [(100 + i, " ".join(w + "###" for w in words(i, 200, 5000)), None, None, 1) for i in range(8)]
    got = {r.doc_id: r.good for r in score_quality(spark.createDataFrame(rows + [(200, None, None, None, 1)], SCHEMA)).collect()}
    assert got == {i: i < 60 for i in got}
    assert score_quality(empty).count() == 0


def test_copies_of_one_text_do_not_fill_the_sample(spark, monkeypatch):
    sizes, fit = [], weak_labels.fit_scorer
    monkeypatch.setattr(weak_labels, "SAMPLE_DOCUMENTS", 50)
    monkeypatch.setattr(weak_labels, "fit_scorer", lambda *a: sizes.append(len(a[3])) or fit(*a))
    text = " ".join(words(1, 60))
    assert score_quality(spark.createDataFrame([(i, text) for i in range(600)], "doc_id bigint, text string")).count() == 600
    assert 20 < sizes[0] < 100


def test_tokens_add_up(spark):
    rows = [(1, "Some words,\nand a second line\n\n\nend"), (2, ""), (3, None), (4, "é ü 漢字")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    first, last = (count_tokens(docs, vocabulary_file(), rule).collect() for rule in ("first", "last"))
    for doc_id, text in rows:
        assert sum(r.n_bytes for r in first if r.doc_id == doc_id) == len((text or "").encode())
        assert len({sum(r.n_tokens for r in side if r.doc_id == doc_id) for side in (first, last)}) == 1


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, "user", "hi"), (2, 1, "assistant", "bad"), (2, 2, "user", "?"),
             (3, 0, "user", None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 1), (3, 1), (1, 9)], "chosen_id bigint, rejected_id bigint")
    got = {(r.chosen_id, r.rejected_id): r for r in format_preferences(turns, pairs).collect()}
    assert set(got) == {(1, 2), (1, 1), (3, 1)}
    row = got[1, 2]
    assert (row.prompt, row.chosen) == ("<|user|>\nhi\n", "<|assistant|>\ngood\n")
    assert [row.chosen[m.start:m.start + m.length] for m in row.chosen_mask] == ["good"]
    assert [row.rejected[m.start:m.start + m.length] for m in row.rejected_mask] == ["bad"]
    assert got[1, 1].chosen == "" and got[3, 1].prompt == ""
