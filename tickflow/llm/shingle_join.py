"""Similarity join of documents on their sets of word shingles.

Two sets link if their Jaccard similarity reaches a threshold; documents are
grouped by the links that connect them. The search runs in three steps:

1. Every shingle is counted over all documents. A set can only link if the
   required part of its shingles occurs in other sets; most documents end here.
2. Linked sets share one of their rarest shingles, so sets are brought together
   in blocks by these.
3. In each block a T-occurrence search finds the sets that share enough shingles
   with a query: short inverted lists are merged, long ones only probed for
   what the merge has found (DivideSkip, Li et al., 2008).

Documents with equal sets count as one node throughout. A block is searched only
until each of its sets is in one group or has been a query, so a block of near
copies costs little more than a single search. A block too large for one task is
split by the rare shingles that its sets share, or into pieces that are compared
with each other, whichever moves fewer sets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.components import Forest, components
from tickflow.llm.texts import (
    BASE, DEALT, dealt, gathered, hash_texts, in_short_batches, parts_of, raw_texts, share_of, small_batches, windows)
from tickflow.session import work_dir

SHINGLE = 5
#: Least similarity, as a fraction: 75 / 100.
SHARE = (75, 100)
#: Most sets of a block that one task searches against each other.
BLOCK_SETS = 4000


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    hashes, starts = hash_texts([text.lower() for text in texts])
    runs, sets = windows(hashes, SHINGLE), []
    for start, end in zip(starts.tolist(), starts[1:].tolist(), strict=False):
        n = end - start
        if n >= SHINGLE:
            sets.append(np.unique(runs[start:end - SHINGLE + 1]))
        else:
            sets.append(windows(hashes[start:end], n) ^ np.uint64(BASE * n % 2**64) if n else np.empty(0, np.uint64))
    return sets


def _mark(shingles: np.ndarray) -> int:
    """Signed 64-bit hash that stands for a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def memberships(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node) of each row; node is null for an empty set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(raw_texts(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([_mark(x) if len(x) else None for x in sets], pa.int64())],
                names=["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def shared_shingles(docs: DataFrame, parts: int) -> DataFrame:
    """(node, n, shingle, sets): each shingle of a set that other sets have too, and how many sets have it."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = {_mark(x): x for x in shingle_sets(raw_texts(batch)) if len(x)}
            if sets:
                sizes, keys = np.array([len(x) for x in sets.values()]), np.concatenate([*sets.values()])
                yield dealt(share_of(keys, parts), np.repeat(np.array([*sets], np.int64), sizes), keys, np.repeat(sizes, sizes))

    def count(entries: pa.Table) -> pa.Table:
        node, key, size = gathered(entries, np.uint64)
        order = np.lexsort((node, key))
        node, key, size = node[order], key[order], size[order]
        once = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]  # equal sets of other batches
        node, key, size = node[once], key[once], size[once]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sets = np.diff(np.r_[first, len(key)])
        sets = np.repeat(sets, sets)
        kept = sets > 1
        return pa.table({"node": node[kept], "n": size[kept], "shingle": key[kept].view(np.int64), "sets": sets[kept].astype(np.int32)})

    entries = docs.select("text").mapInArrow(deal, DEALT)
    return entries.groupBy("part").applyInArrow(count, "node long, n int, shingle long, sets int")


class InvertedLists:
    """Sets by shingle, for T-occurrence searches."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        lengths = [len(x) for x in sets]
        shingles, owners = np.concatenate([np.empty(0, np.int64), *sets]), np.repeat(np.arange(len(sets)), lengths)
        order = np.lexsort((owners, shingles))
        self.owners, shingles = owners[order], shingles[order]
        first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]]) if len(shingles) else np.empty(0, int)
        ends = [*first[1:].tolist(), len(shingles)]
        self.spans = dict(zip(shingles[first].tolist(), zip(first.tolist(), ends, strict=False), strict=False))

    def search(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Sets linked with a query of ``size`` shingles, of which ``shingles`` may occur in others."""
        part, whole = SHARE
        least = -(-size * part // whole)
        lists = sorted((self.owners[a:b] for a, b in filter(None, map(self.spans.get, shingles.tolist()))), key=len)
        if len(lists) < least:
            return np.empty(0, np.int64)
        # Each list left out of the merge lowers by one what the merge must find.
        probed = min(least - 1, int(least / (0.01 * math.log2(len(lists[-1]) + 1) + 1)))
        merged = np.sort(np.concatenate(lists[:len(lists) - probed]), kind="stable")
        found, shared = np.unique(merged, return_counts=True)
        found, shared = found[shared >= least - probed], shared[shared >= least - probed]
        for left, longer in zip(range(probed - 1, -1, -1), lists[len(lists) - probed:], strict=True):
            at = np.searchsorted(longer, found)
            shared = shared + (longer[np.minimum(at, len(longer) - 1)] == found)
            found, shared = found[shared >= least - left], shared[shared >= least - left]
        return found[whole * shared >= part * (size + self.sizes[found] - shared)]


def _block_links(nodes: list[int], sets: list[np.ndarray], sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what all links within a block connect.

    Links work both ways, so the search may end as soon as all sets that haven't
    been queries are in one group. The next query comes from outside the largest.
    """
    index, forest, waiting = InvertedLists(sets, sizes), Forest(len(nodes)), set(range(len(nodes)))
    while waiting:
        groups = Counter(map(forest.root, waiting))
        if len(groups) == 1 and len(waiting) < len(nodes):
            return
        largest = groups.most_common(1)[0][0]
        for query in [k for k in waiting if forest.root(k) != largest] or [min(waiting)]:
            waiting.discard(query)
            for other in index.search(sets[query], int(sizes[query])).tolist():
                if forest.root(other) != forest.root(query):
                    forest.join(other, query)
                    yield nodes[query], nodes[other]


def _link_table(links: Iterable[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links, strict=True) if (links := list(links)) else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _columns(table: pa.Table) -> tuple[list[int], list[np.ndarray], np.ndarray]:
    shingles = [np.array(x, np.int64) for x in table.column("shingles").to_pylist()]
    return table.column("node").to_pylist(), shingles, table.column("n").to_numpy().astype(np.int64)


def links(spark: SparkSession, docs: DataFrame, parts: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """(a, b) links between nodes that connect all linked sets of different content."""
    part, whole = SHARE
    folder = work_dir(spark, "shingles")
    found = shared_shingles(docs, parts).groupBy("node").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("found"))
    found.filter(F.size("found") * whole >= F.col("n") * part).select("node", "n", F.col("found.shingle").alias("shingles")).write.parquet(f"{folder}/sets")
    sets = spark.read.schema("node long, n int, shingles array<long>").parquet(f"{folder}/sets")

    # In the order of rarity, linked sets meet in the first n - ceil(n * part / whole) + 1 shingles; those no other set has come first.
    first = F.size("shingles") - F.ceil(F.col("n") * part / whole).cast("int") + 1
    rare = sets.select("node", F.explode(F.slice("shingles", 1, first)).alias("shingle"))
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("hub"), F.count("*").alias("sets")).filter("sets > 1")
    meetings = rare.join(hubs, "shingle").filter("node != hub").select("node", "hub").distinct()
    blocks = components(spark, meetings).withColumnRenamed("component", "block")
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema("node long, block long").parquet(f"{folder}/blocks")
    members = sets.join(blocks, "node")
    large = blocks.groupBy("block").count().filter(F.col("count") > block_sets)

    def search(rows: pa.Table) -> pa.Table:
        return _link_table(_block_links(*_columns(rows)))

    small = members.join(large, "block", "left_anti").groupBy("block").applyInArrow(search, "a long, b long")
    if not large.head(1):
        return small
    stars, dealt_sets = deal_large_blocks(spark, sets, blocks.join(large, "block").select(F.col("block").alias("group"), "node"), rare, block_sets)
    return small.union(stars).union(dealt_sets.groupBy("group", "piece", "turn").applyInArrow(_asked_links, "a long, b long"))


def _compared_with_first(spark: SparkSession, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(group, node, first, linked): whether each set is linked with the one of the smallest node of its group."""
    part, whole = SHARE
    first = groups.groupBy("group").agg(F.min("node").alias("first")).join(
        sets.select(F.col("node").alias("first"), F.col("n").alias("first_n"), F.col("shingles").alias("first_shingles")), "first")
    shared = F.size(F.array_intersect("shingles", "first_shingles"))
    linked = (F.col("node") == F.col("first")) | (shared * whole >= (F.col("n") + F.col("first_n") - shared) * part)
    folder = work_dir(spark, "compared")
    groups.join(sets, "node").join(first, "group").select("group", "node", "first", linked.alias("linked")).write.parquet(folder)
    return spark.read.schema("group long, node long, first long, linked boolean").parquet(folder)


def deal_large_blocks(spark: SparkSession, sets: DataFrame, groups: DataFrame, rare: DataFrame, block_sets: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) found in blocks with more sets than one task takes, and what is left to search there.

    ``groups`` has the block of each node as ``group``, and ``rare`` the shingles of
    which linked sets share one. All sets are compared with the first of their
    block. Those linked with it are connected and needn't be compared with each
    other, which leaves little in a block of near copies. Where sets hang together
    by chains of single shingles, the others only meet the sets that share a rare
    shingle with them. The second table has the sets of each group, piece and turn:
    those ``asked`` are to be compared with all that aren't.
    """
    counts = [F.count("*").alias("sets"), F.count_if("asked").alias("n_asked")]
    pieces, turns = F.ceil(F.col("sets") / block_sets), F.ceil(F.col("n_asked") / block_sets)
    moved = F.col("sets") * turns + F.col("n_asked") * pieces

    tested = _compared_with_first(spark, sets, groups)
    stars = tested.filter("linked and node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    left = tested.select("group", "node", (~F.col("linked")).alias("asked"))
    meeting = left.join(rare, "node")
    shingles = meeting.groupBy("group", "shingle").agg(*counts).filter("n_asked > 0 and sets > 1")
    ways = left.groupBy("group").agg(*counts).select("group", moved.alias("whole")).join(
        shingles.groupBy("group").agg(F.sum(moved).alias("split")), "group")
    whole = left.join(ways.filter("whole <= split"), "group").select("group", "node", "asked")
    split = shingles.join(ways.filter("split < whole"), "group").select("group", "shingle", "sets")
    split = meeting.join(split, ["group", "shingle"]).select(F.col("shingle").alias("group"), "node", "asked", "sets")

    # A shingle that very many sets share is most likely one of near copies again.
    common = split.filter(F.col("sets") > block_sets)
    if common.head(1):
        tested = _compared_with_first(spark, sets, common.select("group", "node"))
        stars = stars.union(tested.filter("linked and node != first").select("node", "first"))
        split = split.filter(F.col("sets") <= block_sets).drop("sets").union(tested.select("group", "node", ~F.col("linked")))
    else:
        split = split.drop("sets")

    left = whole.union(split)
    sizes = left.groupBy("group").agg(*counts).filter("n_asked > 0").select("group", pieces.cast("int").alias("pieces"), turns.cast("int").alias("turns"))
    left = left.join(sizes, "group").join(sets, "node")
    piece, turn = (F.pmod(F.xxhash64("node"), name).cast("int") for name in ("pieces", "turns"))
    every = [F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in ("pieces", "turns")]
    names = ["group", "node", "n", "shingles"]
    index = left.select(*names, F.lit(False).alias("asked"), piece.alias("piece"), every[1].alias("turn"))
    queries = left.filter("asked").select(*names, "asked", every[0].alias("piece"), turn.alias("turn"))
    return stars, index.union(queries)


def _asked_links(rows: pa.Table) -> pa.Table:
    """Links between the sets asked for and the others."""
    asked = rows.column("asked").to_numpy(zero_copy_only=False)
    nodes, sets, sizes = _columns(rows.filter(pa.array(~asked)))
    index, found = InvertedLists(sets, sizes), []
    for node, shingles, size in zip(*_columns(rows.filter(pa.array(asked))), strict=True):
        found += [(node, nodes[k]) for k in index.search(shingles, int(size)).tolist()]
    return _link_table(found)


def similar_groups(spark: SparkSession, docs: DataFrame, parts: int | None = None, block_sets: int = BLOCK_SETS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, a document's own
    included. Null or blank texts have no shingles and link with nothing. Rows
    without an id stay, but lend no id to others. Repeated rows link with each other.
    """
    parts = parts or parts_of(docs)
    docs = in_short_batches(docs).select(F.col("doc_id").cast("long"), "text")
    folder = work_dir(spark, "groups")
    memberships(docs).write.parquet(f"{folder}/members")
    members = spark.read.schema("doc_id long, n_shingles long, node long").parquet(f"{folder}/members")
    groups = components(spark, links(spark, docs, parts, block_sets))
    nodes = members.groupBy("node").agg(F.min("doc_id").alias("least")).filter("node is not null")
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = nodes.join(least, "component").select("node", "component_id")
    return members.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
