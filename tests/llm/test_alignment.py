"""Token alignment against a plain Python version that compares all spans of a text."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from gannet.llm import alignment
from gannet.llm.alignment import add_link_strength, align_tokens
from gannet.llm.token_counts import vocabulary_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return [vocabulary_file(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def spans(tokens):
    at, out = 0, []
    for i, token in tokens:
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def aligned_by_hand(text, files):
    byte_level, pieces = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    letters = alignment.byte_letters()
    a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i)))
         for i in byte_level.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return 0, 0, 0, "", Counter()
    a, b = spans(a), spans(b)
    links = Counter((i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e)
    groups, done = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        sides = [",".join(str(i) for i, s, e in side if s >= done and e <= cut) for side in (a, b)]
        groups.append("|".join(sides))
        done = cut
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment_equals_brute_force(spark, files, monkeypatch):
    # So high a share that the pairs are split into frequent and rare ones.
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", 1 / 50)
    texts = ["The cat sat on the mat.", "unbelievably  odd   spacing \n\t here ", None, "", " ", "naïve café — ﬁne 👩‍🚀 日本語",
             "a ▁ b", "<|endoftext|> and </s> are plain text", "the the the the", "the the the the", "x" * 3000,
             "tab\tand\r\nbreak's it'll", "\x00", "word" + " " * 6000 + "word"]
    rows = [(i, text, "extra", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, groups string, n long").repartition(3)
    aligned = align_tokens(docs, *files)
    expected = {i: aligned_by_hand(text, files) for i, text in enumerate(texts)}
    totals = sum((e[4] for e in expected.values()), Counter())
    highest = {b: max(n for (_, j), n in totals.items() if j == b) for _, b in totals}
    got = {r.doc_id: r for r in aligned.collect()}
    strength = {r.doc_id: r for r in add_link_strength(aligned.drop("groups")).collect()}
    assert len(got) == len(strength) == len(texts)
    for i, (n_a, n_b, n_groups, groups, links) in expected.items():
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.groups, row.n_links) == (n_a, n_b, n_groups, groups, links.total()), texts[i]
        assert {(p.id_a, p.id_b): p.n for p in row.pairs} == links
        assert strength[i].count_sum == sum(n * totals[pair] for pair, n in links.items())
        assert strength[i].n_best == sum(n for pair, n in links.items() if totals[pair] == highest[pair[1]])


def test_repeated_ids_stay_apart_and_empty_tables_stay_empty(spark, files):
    docs = spark.createDataFrame([(1, "one"), (1, "one two"), (None, "one")], "doc_id long, text string")
    assert sorted(r.n_a for r in add_link_strength(align_tokens(docs, *files)).collect()) == [1, 1, 2]
    assert add_link_strength(align_tokens(docs.where(F.lit(False)), *files)).isEmpty()
