"""Exact Jaccard self-join of documents on sets of word n-grams, through prefix trees.

Two documents are linked when their sets overlap by ``percent`` of their union.
The work narrows in steps, each of which keeps every link:

1. Texts with equal sets become one set.
2. The n-grams are brought together by value.  N-grams of a single set cannot
   overlap with anything and are only counted; the others get a global order,
   rarest first.
3. A linked pair overlaps in so many n-grams that both have a common one among
   their first few in that order.  Sets without such a partner drop out, and
   the rest fall into small groups of candidates.
4. Each group's ordered sets are stored in a prefix tree.  A set is compared
   with all others by walking the tree: sets with a common beginning share the
   overlap counted so far, and a branch is left as soon as the n-grams that
   remain could not make up for what is missing.

Groups of any size are split into blocks.  A few anchor sets visit every block,
which ties large groups of near copies together; only sets that are still
apart from the largest part of their group are then compared across blocks,
two blocks at a time.

N-grams and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gannet.llm.common import drop_listed, stored
from gannet.llm.components import connected_components
from gannet.llm.words import SPACED, mix, read_words, shingle_sets, slices

# N-grams that one task orders at a time, and sets in one prefix tree; larger tables get more tasks.
GRAMS_PER_PART = 2_000_000
SETS_PER_BLOCK = 1_000
ANCHORS = 8


def needed_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap that a set of n has with a set it is linked to."""
    return -(-n * percent // 100)


def _set_ids(text: np.ndarray, grams: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and id of each text's set; the id depends on the set's members alone."""
    first = np.searchsorted(text, np.arange(n_texts + 1))
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + np.uint64(1)), out=sums[1:])
    return np.diff(first), mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, _text_hash, n (distinct n-grams) and set_id of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, grams = shingle_sets(read_words(batch.column("text"), SPACED), size)
            n, ids = _set_ids(text, grams, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_text_hash"), pa.array(n.astype(np.int64)), pa.array(ids)],
                ["doc_id", "_text_hash", "n", "set_id"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_text_hash"),
                       "text").mapInArrow(measure, "doc_id bigint, _text_hash bigint, n bigint, set_id bigint")


# A packed row holds n-grams of many sets: parallel arrays of set ids, set
# sizes and counts, and the n-grams of one set after the other.
_PACKED = "part bigint, sets binary, sizes binary, counts binary, grams binary"


def _pack(part: np.ndarray, sets: np.ndarray, sizes: np.ndarray, grams: np.ndarray) -> pa.RecordBatch:
    """One packed row per part; the arrays are parallel, with the grams of a set and part adjacent."""
    order = np.argsort(part, kind="stable")
    part, sets, sizes, grams = part[order], sets[order], sizes[order], grams[order]
    new_part = np.flatnonzero(np.diff(part, prepend=-1))
    starts = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.append(True, sets[1:] != sets[:-1])[:len(sets)]))
    counts = np.diff(np.append(starts, len(part))).astype(np.int32)
    ends, run = np.append(new_part[1:], len(part)), np.searchsorted(starts, np.append(new_part, len(part)))
    columns = [[], [], [], []]
    for i, (low, high) in enumerate(zip(new_part, ends)):
        runs = slice(run[i], run[i + 1])
        for column, values in zip(columns, (sets[starts[runs]], sizes[starts[runs]].astype(np.int32), counts[runs],
                                            grams[low:high])):
            column.append(values.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(part[new_part].astype(np.int64)),
                                       *[pa.array(c, pa.binary()) for c in columns]],
                                      ["part", "sets", "sizes", "counts", "grams"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parallel arrays (set id, set size, gram) of all packed rows."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    counts = joined("counts", np.int32)
    return (np.repeat(joined("sets", np.int64), counts), np.repeat(joined("sizes", np.int32), counts),
            joined("grams", np.uint64))


def packed_grams(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """The n-grams of all sets, packed by value range; a set that a task meets again is skipped."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in slices(batches):
            text, grams = shingle_sets(read_words(batch.column("text"), SPACED), size)
            n, ids = _set_ids(text, grams, batch.num_rows)
            fresh = np.zeros(batch.num_rows, bool)
            fresh[np.unique(ids, return_index=True)[1]] = True
            fresh &= ~np.isin(ids, seen)
            seen = np.concatenate([seen, ids[fresh]])
            keep = fresh[text]
            text, grams = text[keep], grams[keep]
            if len(grams):
                yield _pack((grams % np.uint64(parts)).astype(np.int64), ids[text], n[text], grams)

    return docs.select("text").mapInArrow(pack, _PACKED)


def shared_grams(packed: DataFrame, parts: int) -> DataFrame:
    """Only the n-grams that two or more sets have, as ordered keys, packed by set."""

    def share(table: pa.Table) -> pa.Table:
        sets, sizes, grams = _unpack(table)
        order = np.lexsort((sets, grams))
        sets, sizes, grams = sets[order], sizes[order], grams[order]
        once = np.append(True, (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1]))
        sets, sizes, grams = sets[once], sizes[once], grams[once]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        times = np.diff(np.append(first, len(grams)))
        # Ordered by frequency (in half powers of two), then by hash.
        level = np.minimum(63, 2 * np.log2(times)).astype(np.uint64)
        keys = (np.repeat(level, times) << np.uint64(57)) | (grams >> np.uint64(7))
        keep = np.repeat(times, times) > 1
        sets, sizes, keys = sets[keep], sizes[keep], keys[keep]
        order = np.argsort(sets, kind="stable")
        if not len(order):
            return pa.table({name: pa.array([], kind) for name, kind in zip(
                ["part", "sets", "sizes", "counts", "grams"], [pa.int64(), *[pa.binary()] * 4])})
        return pa.Table.from_batches([_pack((sets[order].view(np.uint64) % np.uint64(parts)).astype(np.int64),
                                            sets[order], sizes[order], keys[order])])

    return packed.groupBy("part").applyInArrow(share, _PACKED)


def candidate_sets(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a partner: set_id, n, grams (shared ones, in order), n_probes (those it must be found by)."""

    def gather(table: pa.Table) -> pa.Table:
        sets, sizes, keys = _unpack(table)
        order = np.lexsort((keys, sets))
        sets, sizes, keys = sets[order], sizes[order], keys[order].view(np.int64)
        first = np.flatnonzero(np.append(True, sets[1:] != sets[:-1])[:len(sets)])
        n, shared_n = sizes[first].astype(np.int64), np.diff(np.append(first, len(sets)))
        probes = shared_n - needed_overlap(n, percent) + 1
        rows = np.flatnonzero(probes > 0)
        kept = np.repeat(probes > 0, shared_n)
        offsets = np.append(0, np.cumsum(shared_n[rows])).astype(np.int32)
        return pa.table({"set_id": sets[first][rows], "n": n[rows],
                         "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[kept])),
                         "n_probes": probes[rows].astype(np.int32)})

    return shared.groupBy("part").applyInArrow(gather, "set_id bigint, n bigint, grams array<bigint>, n_probes int")


class PrefixTree:
    """Ordered sets stored by common beginnings, each run of n-grams without a branch as one node."""

    def __init__(self, grams: list[list[int]], sizes: list[int]):
        self.order = sorted(range(len(grams)), key=grams.__getitem__)
        self.grams, self.sizes = grams, sizes
        # A node is (n-grams, last n-gram, smallest set below, most n-grams below, sets ending here, children).
        top: list[tuple] = []
        stack = [(0, len(grams), 0, top)]
        while stack:
            low, high, depth, siblings = stack.pop()
            node, branches = self._node(low, high, depth)
            siblings.append(node)
            stack += [(*branch, node[-1]) for branch in branches]
        self.root = top[0]

    def _node(self, low: int, high: int, depth: int) -> tuple[tuple, list[tuple[int, int, int]]]:
        """Node of the sets order[low:high], which agree on their first ``depth`` n-grams, and its branches."""
        first, last = self.grams[self.order[low]], self.grams[self.order[high - 1]]
        end, limit = depth, min(len(first), len(last))
        if low == high - 1:
            end = limit
        while end < limit and first[end] == last[end]:
            end += 1
        at = low
        while at < high and len(self.grams[self.order[at]]) == end:
            at += 1
        below, ending, branches = self.order[low:high], self.order[low:at], []
        while at < high:
            gram, upto = self.grams[self.order[at]][end], at + 1
            while upto < high and self.grams[self.order[upto]][end] == gram:
                upto += 1
            branches.append((at, upto, end))
            at = upto
        return (frozenset(first[depth:end]), first[end - 1] if end > depth else None,
                min(self.sizes[i] for i in below), max(len(self.grams[i]) for i in below) - end, ending, []), branches

    def linked(self, grams: list[int], size: int, percent: int, skip) -> Iterator[int]:
        """Sets whose overlap with the given one reaches ``percent`` of the union."""
        members, stack = frozenset(grams), [(self.root, 0, len(grams))]
        while stack:
            (run, last, smallest, rest, ending, children), overlap, left = stack.pop()
            if run:
                overlap += len(run & members)
                left = len(grams) - bisect_right(grams, last)
            # overlap / (size + other - overlap) >= percent / 100, with the most that can still be added
            if (overlap + min(rest, left)) * (100 + percent) < percent * (size + smallest):
                continue
            for i in ending:
                if not skip(i) and overlap * (100 + percent) >= percent * (size + self.sizes[i]):
                    yield i
            stack += [(child, overlap, left) for child in children]


def tree_links(ids: list[int], grams: list[list[int]], sizes: list[int], labels: list[int], probes: list[bool],
               percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets as far as links between probes and all sets can.

    Sets with the same label count as connected already.  All sets that are no
    probes have one label.
    """
    parent = {x: x for x in {*labels}}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree, links = PrefixTree(grams, sizes), []

    def visit(i: int) -> None:
        for j in tree.linked(grams[i], sizes[i], percent, lambda j: find(labels[j]) == find(labels[i])):
            parent[find(labels[j])] = find(labels[i])
            links.append((ids[i], ids[j]))

    turns = [i for i, probe in enumerate(probes) if probe]
    for i in turns[:ANCHORS]:
        visit(i)
    # Two sets that are both connected to this one need no comparison with each other.
    # Sets that do not probe must be part of it: only the others can find links to them.
    if all(probes):
        roots, times = np.unique([find(x) for x in labels], return_counts=True)
        common = int(roots[np.argmax(times)])
    else:
        common = labels[probes.index(False)]
    for i in turns[ANCHORS:]:
        if find(labels[i]) != find(common):
            visit(i)
    return links


def _links(units: DataFrame, percent: int) -> DataFrame:
    """Run ``tree_links`` for every group within every unit: a, b."""

    def join(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        groups = table.column("group").to_numpy()
        order = np.argsort(groups, kind="stable")
        bounds = np.flatnonzero(np.append(True, np.diff(groups[order]) != 0))
        for rows in np.split(order, bounds[1:]):
            if len(rows) > 1:
                part = table.take(pa.array(rows))
                found += tree_links(*(part.column(c).to_pylist() for c in ("set_id", "grams", "n", "label", "probe")),
                                    percent)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()),
                         "b": pa.array([x[1] for x in found], pa.int64())})

    return units.groupBy("unit").applyInArrow(join, "a bigint, b bigint")


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all candidate sets as their full set of links would: a, b (set ids)."""
    probe = sets.select("set_id", F.explode(F.slice("grams", F.lit(1), F.col("n_probes"))).alias("gram"))
    heads = stored(probe.groupBy("gram").agg(F.min("set_id").alias("head"), F.count("*").alias("n")).where("n > 1")
                   .drop("n"), "gram-heads")
    near = probe.join(heads, "gram").where("set_id <> head").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    groups = connected_components(near)
    sizes = stored(groups.groupBy("label").agg(F.count("*").alias("size")).select(
        F.col("label").alias("group"), F.ceil(F.col("size") / SETS_PER_BLOCK).alias("blocks"), "size"), "group-sizes")
    member = sets.join(groups, sets["set_id"] == groups["node"]).select("set_id", "n", "grams", F.col("label").alias("group"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    # The few sets with the smallest hashes of a split group visit all of its blocks.
    anchor = F.pmod(F.xxhash64(F.lit("anchor"), "set_id"), F.col("size")) < ANCHORS
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    member = stored(member.join(sizes, "group").withColumn("block", block), "group-members")
    bundles = max(1, sets.count() // SETS_PER_BLOCK)
    unit = F.when(F.col("blocks") > 1, F.xxhash64("group", "visits")).otherwise(F.pmod(F.xxhash64("group"), F.lit(bundles)))

    first = member.withColumn("visits", F.explode(
        F.when((F.col("blocks") > 1) & anchor, everywhere).otherwise(F.array("block"))))
    links = stored(_links(first.withColumns({"unit": unit, "label": F.col("set_id"), "probe": F.lit(True)}), percent),
                   "set-links")

    # What is still apart in split groups is compared across blocks; everything else is compared already.
    split = member.where("blocks > 1")
    if split.isEmpty():
        return links
    parts = connected_components(links)
    split = stored(split.join(parts, split["set_id"] == parts["node"], "left")
                   .withColumn("label", F.coalesce("label", "set_id")).drop("node"), "split-groups")
    largest = stored(split.groupBy("group", "label").count().groupBy("group").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("parts"),
        F.ceil(F.max("count") / SETS_PER_BLOCK).alias("main_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / SETS_PER_BLOCK).alias("probe_blocks")).where("parts > 1")
        .drop("parts"), "main-parts")
    # Blocks of probes come first, those of the largest part after them.  Two blocks meet if one holds probes.
    probe, own = F.col("label") != F.col("main"), F.col("block")
    others = F.when(probe, F.sequence(F.lit(0).cast("long"), F.col("probe_blocks") + F.col("main_blocks") - 1)).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("probe_blocks") - 1))
    second = (split.join(largest, "group").withColumn("probe", probe)
              .withColumn("block", F.when(probe, F.pmod(F.xxhash64("set_id"), F.col("probe_blocks"))).otherwise(
                  F.col("probe_blocks") + F.pmod(F.xxhash64("set_id"), F.col("main_blocks"))))
              .withColumn("other", F.explode(others)).where(own != F.col("other"))
              .withColumn("unit", F.xxhash64("group", F.least(own, "other"), F.greatest(own, "other"))))
    return links.union(stored(_links(second, percent), "set-links"))


def labelled_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, _text_hash, n and the label that the document's group shares (null without words)."""
    sets = stored(document_sets(docs, size), "document-sets")
    parts = max(16, (sets.agg(F.sum("n")).first()[0] or 0) // GRAMS_PER_PART)
    candidates = stored(candidate_sets(shared_grams(packed_grams(docs, size, parts), parts), percent), "candidate-sets")
    groups = connected_components(set_links(candidates, percent))
    return sets.join(groups, sets["set_id"] == groups["node"], "left").select(
        "doc_id", "_text_hash", "n", F.when(F.col("n") > 0, F.coalesce("label", "set_id")).alias("label"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of near duplicates it belongs to.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are
    separated by ASCII white space, A-Z count as lower case.  A text with fewer
    than ``size`` words is one n-gram; a text without words has none and is
    linked to nothing.  Returns one row per input row: doc_id, n_shingles and
    component_id, the smallest doc_id reachable over links.
    """
    labelled = stored(labelled_documents(docs, size, percent), "document-groups")
    smallest = stored(labelled.where("label is not null").groupBy(F.col("label").alias("_label"))
                      .agg(F.min("doc_id").alias("_smallest")), "smallest-ids")
    return (labelled.join(smallest, labelled["label"] == smallest["_label"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("_smallest", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Documents without words stay.  Rows with the same doc_id and text are one
    document and stay or go together.
    """
    labelled = stored(labelled_documents(docs, size, percent).where("label is not null"), "document-groups")
    place = F.struct("doc_id", "_text_hash")
    first = stored(labelled.groupBy(F.col("label").alias("_label")).agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
                   .where("_n > 1").drop("_n"), "first-documents")
    gone = stored(labelled.join(first, labelled["label"] == first["_label"]).where(~place.eqNullSafe(F.col("_first")))
                  .select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash")).distinct(), "later-documents")
    return drop_listed(docs, gone)
