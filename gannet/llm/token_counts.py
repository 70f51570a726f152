"""Count a tokenizer's tokens per section of a document.

A document is encoded once, as a whole, because cutting it first would change
the tokens at the cuts.  Every token keeps the byte span it came from, and the
spans are joined with those of the sections.  A token that crosses a boundary
is counted once, by a rule: with the section that holds its first byte or the
one that holds its last.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gannet.llm.words import slices, text_bytes

# How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space that the split pattern would run out of stack on.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")

_encodings: dict[int, tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]] = {}


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, one that doesn't split, and the length of each token; built once per process."""
    key = hash(ranks)
    if key not in _encodings:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        lengths = np.zeros(max(table.values()) + 1, np.int64)
        lengths[list(table.values())] = [len(token) for token in table]
        _encodings[key] = (*[tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={})
                             for name, pattern in (("ranks", SPLIT_PATTERN), ("whole", r"(?s).+"))], lengths)
    return _encodings[key]


def encode_text(encoding: tiktoken.Encoding, whole: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text.

    The pattern makes one piece of a run of white space, but for its last
    character if a word follows.  Very long runs are cut out by that rule and
    encoded with ``whole``, whose pattern takes all it gets as one piece.
    """
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[at:run.start()]) + whole.encode_ordinary(text[run.start():end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def section_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which sections begin: every text, and every line within it."""
    lines = np.flatnonzero(data == 0x0A) + 1
    return np.unique(np.concatenate([offsets[:-1], lines[lines < len(data)]]))


def count_tokens(docs: DataFrame, vocabulary: str, crossing: str = "first") -> DataFrame:
    """Tokens of every line of every document.

    ``docs`` needs doc_id and text; ``vocabulary`` is the path of a rank file on
    the driver.  ``crossing`` is ``first`` or ``last``: the line that gets a
    token which spans several.  A line includes its line feed.  Returns doc_id,
    section (from 0), n_bytes, n_tokens and n_crossing (the counted tokens that
    reach into another line).  A missing or empty text is one section without tokens.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, whole, lengths = _encoding(ranks)
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            tokens = [np.array(encode_text(encoding, whole, text or ""), np.int64)
                      for text in batch.column("text").to_pylist()]
            ends = np.cumsum(lengths[np.concatenate(tokens)])
            begins = np.append(0, ends[:-1])[:len(ends)]
            # An empty text begins where the next one does, so its section is added by hand.
            starts = section_starts(data, offsets)
            starts = starts[starts < len(data)]
            first = np.searchsorted(starts, begins, side="right") - 1
            last = np.searchsorted(starts, ends - 1, side="right") - 1
            home = first if crossing == "first" else last
            n = np.bincount(home, minlength=len(starts))
            crossed = np.bincount(home[first != last], minlength=len(starts))
            text = np.searchsorted(offsets, starts, side="right") - 1
            empty = np.flatnonzero(np.diff(offsets) == 0)
            text, none = np.concatenate([text, empty]), np.zeros(len(empty), np.int64)
            number = np.append(np.arange(len(starts)) - np.searchsorted(starts, offsets[text[:len(starts)]]), none)
            size = np.append(np.diff(np.append(starts, len(data))), none)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), *[pa.array(x.astype(np.int64)) for x in (
                    number, size, np.append(n, none), np.append(crossed, none))]],
                ["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, section bigint, n_bytes bigint, n_tokens bigint, n_crossing bigint")
