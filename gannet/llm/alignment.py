"""Align the tokens of two tokenizers on the same text.

Both token sequences cover the same bytes, so every token start of one side
lies in exactly one token of the other.  ``merge_asof``, keyed by document,
finds that covering token for each side; the union of both directions is every
pair of tokens that overlap.  Where tokens of both sides end at the same byte,
the sequences can be cut into groups that stand for the same piece of text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gannet.llm.common import stored
from gannet.llm.token_counts import SPLIT_PATTERN
from gannet.llm.words import slices

# Runs of white space from which on the fast tokenizer would run out of stack.
LONG_SPACE = re.compile(r"\s{5000}")
# A pair is frequent if it makes up this share of all links; there can be no more than 1 / share such pairs.
FREQUENT_SHARE = 1 / 50_000

_tokenizers: dict[tuple[type, int], "TokenTable"] = {}


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTable:
    """What is known of each token id: its bytes, their number, and its decimal form before each kind of mark."""

    def __init__(self, token_bytes: dict[int, bytes]):
        size = max(token_bytes) + 1
        self.token_bytes = np.array([token_bytes.get(i, b"") for i in range(size)], object)
        self.lengths = np.array([len(token) for token in self.token_bytes])
        self.names = {mark: np.array([f"{i}{mark}" for i in range(size)], object) for mark in ",|;"}

    def reproduces(self, ids: list[int], text: str) -> bool:
        return b"".join(self.token_bytes[ids].tolist()) == (" " + text).encode()


class ByteTokenizer(TokenTable):
    """Byte-level BPE from a JSON file; encodes a space and the text."""

    def __init__(self, file: bytes):
        self.exact = tokenizers.Tokenizer.from_buffer(file)
        self.exact.encode_special_tokens = True
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in json.loads(file)["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__({rank: token for token, rank in ranks.items()})

    def reproduces(self, ids: list[int], text: str) -> bool:
        return self.fast.decode_bytes(ids) == (" " + text).encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.exact.encode(" " + text, add_special_tokens=False).ids if LONG_SPACE.search(text)
                else self.fast.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer(TokenTable):
    """Sentence pieces from a model file, which adds the space itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = {i: self.model.id_to_piece(i) for i in range(self.model.get_piece_size())}
        super().__init__({i: bytes.fromhex(piece[3:5]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                          for i, piece in pieces.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _tokenizer(kind: type[TokenTable], file: bytes) -> TokenTable:
    """One tokenizer of each file per process."""
    key = (kind, hash(file))
    if key not in _tokenizers:
        _tokenizers[key] = kind(file)
    return _tokenizers[key]


def token_spans(ids: list[list[int]], table: TokenTable) -> pd.DataFrame:
    """Tokens of several texts in order: text, id, and the bytes from start to end, counted on over all texts."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    end = np.cumsum(table.lengths[flat])
    return pd.DataFrame({"text": np.repeat(np.arange(len(ids)), [len(text) for text in ids]), "id": flat,
                         "start": end - table.lengths[flat], "end": end})


def overlapping(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share a byte: text, left id, right id."""
    covering = pd.merge_asof(left, right, on="start", by="text", suffixes=("_a", "_b"))
    # Tokens that start together are found from the left already; so here only earlier ones count.
    covered = pd.merge_asof(right, left, on="start", by="text", suffixes=("_b", "_a"))
    begun = np.isin(right["start"].to_numpy(), left["start"].to_numpy(), assume_unique=True)
    return pd.concat([covering[["text", "id_a", "id_b"]], covered.loc[~begun, ["text", "id_a", "id_b"]]])


def group_texts(left: pd.DataFrame, right: pd.DataFrame, tables: tuple[TokenTable, TokenTable],
                n_texts: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups of each text, and the groups written as ``a1,a2|b1;a3|b2,b3``."""
    cuts = np.intersect1d(left["end"], right["end"], assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, left["end"]), np.searchsorted(cuts, right["end"])
    written = np.empty(len(left) + len(right), object)
    # Each group has its left tokens, then its right ones.
    for tokens, table, mine, other, side, mark in ((left, tables[0], group_a, group_b, "left", "|"),
                                                   (right, tables[1], group_b, group_a, "right", ";")):
        ids = tokens["id"].to_numpy()
        names = table.names[","][ids]
        last = np.flatnonzero(np.diff(mine, append=-1))
        names[last] = table.names[mark][ids[last]]
        written[np.arange(len(mine)) + np.searchsorted(other, mine, side=side)] = names
    texts = np.arange(n_texts + 1)
    edges = np.searchsorted(left["text"], texts) + np.searchsorted(right["text"], texts)
    n_groups = np.diff(np.searchsorted(left["text"].to_numpy()[np.searchsorted(left["end"], cuts)], texts))
    written = written.tolist()
    return n_groups, ["".join(written[a:b])[:-1] for a, b in zip(edges[:-1], edges[1:])]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Both tokenizations of every text, aligned.

    ``docs`` needs doc_id and text; other columns are ignored.  ``byte_file`` is
    the JSON file of a byte-level BPE and ``piece_file`` a sentence-piece model,
    both on the driver.  Returns doc_id, n_a and n_b (tokens of either), n_groups,
    n_links (pairs of tokens that overlap), groups (token ids as ``a1,a2|b1;a3|b2``)
    and pairs (linked ids with the number of their links in the text).

    Every text is encoded whole.  A text that is missing or empty, or that one of
    the tokenizers does not reproduce byte by byte after a leading space, has no
    tokens and no groups.  Repeated rows are aligned each on its own.
    """
    with open(byte_file, "rb") as first, open(piece_file, "rb") as second:
        files = first.read(), second.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _tokenizer(ByteTokenizer, files[0]), _tokenizer(PieceTokenizer, files[1])
        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            encoded = [side.encode(texts) for side in sides]
            for i, text in enumerate(texts):
                if not text or not all(side.reproduces(ids[i], text) for side, ids in zip(sides, encoded)):
                    encoded[0][i] = encoded[1][i] = []
            left, right = (token_spans(ids, side) for side, ids in zip(sides, encoded))
            n_groups, groups = group_texts(left, right, sides, len(texts))
            links = overlapping(left, right)
            pairs = links.groupby(["text", "id_a", "id_b"], sort=True).size()
            text = pairs.index.get_level_values("text")
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
            values = pa.StructArray.from_arrays(
                [pa.array(pairs.index.get_level_values(name).to_numpy(np.int32)) for name in ("id_a", "id_b")]
                + [pa.array(pairs.to_numpy(np.int32))], ["id_a", "id_b", "n"])
            counts = [[len(ids) for ids in encoded[0]], [len(ids) for ids in encoded[1]], n_groups,
                      np.bincount(links["text"].to_numpy(np.int64), minlength=len(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(np.asarray(n, np.int64)) for n in counts], pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(offsets, values)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
               "pairs array<struct<id_a:int,id_b:int,n:int>>")


def pair_strengths(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus, and whether that is the most for its right id."""
    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.id_a", "pair.id_b")
              .agg(F.sum("pair.n").alias("count")))
    of_right_id = Window.partitionBy("id_b")
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_right_id))


def add_link_strength(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum: links that are the commonest for their right id, and the corpus counts of all links.

    ``aligned`` is what ``align_tokens`` returns; ``pairs`` is dropped.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    strengths = stored(pair_strengths(rows), "pair-strengths")
    total = strengths.agg(F.sum("count")).first()[0] or 0
    # Frequent pairs are in nearly every text.  They are few by definition and need no shuffle; the rest has no hot key.
    frequent = F.broadcast(strengths.where(F.col("count") >= total * FREQUENT_SHARE))
    rare = strengths.where(F.col("count") < total * FREQUENT_SHARE)
    links = rows.select("_row", F.explode("pairs").alias("pair")).select("_row", "pair.*")
    keys = ["id_a", "id_b"]
    found = [links.join(frequent, keys), links.join(frequent, keys, "left_anti").join(rare, keys)]
    sums = [part.groupBy("_row").agg(F.sum(F.col("n") * F.col("count")).alias("count_sum"),
                                     F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"))
            for part in found]
    both = reduce(DataFrame.unionByName, sums).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("count_sum", "n_best")])
    zero = {"n_best": 0, "count_sum": 0}
    return rows.drop("pairs").join(both, "_row", "left").drop("_row").fillna(zero)
