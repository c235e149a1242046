"""Removal of word passages that an earlier document holds already.

A repeat of ``WINDOW`` words contains, at any alignment, one of the blocks of
``BLOCK`` words that the earlier document splits into. So only these blocks are
indexed, and every rolling window of ``BLOCK`` words probes the index. Hits are
extended: the windows of ``WINDOW`` words around them, on both sides, are
compared, and what is confirmed in a row makes up the whole repeat. Words are
compared by 64-bit hashes of their sequence.

Blocks, probes and windows are dealt out by their hash. A passage that very
many documents share adds one entry for each document to one part.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.texts import (
    DEALT, dealt, gathered, hash_texts, in_short_batches, parts_of, raw_texts, share_of, small_batches, spare_name, windows)

WINDOW = 13
#: The longest block of which any window holds a whole one.
BLOCK = (WINDOW + 1) // 2


def _whole(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each run of ``size`` words that lies within one text."""
    lengths = np.maximum(np.diff(starts) - size + 1, 0)
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def home_of(homes: int) -> Column:
    """Group that holds a text, by a hash of its doc_id, so that ids in even steps are spread too; without an id, of its text."""
    return F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(homes)).cast("int")


def homes_of(ids: np.ndarray, homes: int) -> np.ndarray:
    """The same for an array of ids: XXH64 of eight bytes with the seed 42, as in Spark."""
    a, b, c, d, e = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    x = (e + np.uint64(42 + 8)) ^ (turned(ids.astype(np.int64).view(np.uint64) * b, 31) * a)
    x = turned(x, 27) * a + d
    x = (x ^ (x >> np.uint64(33))) * b
    x = (x ^ (x >> np.uint64(29))) * c
    return ((x ^ (x >> np.uint64(32))).view(np.int64) % homes).astype(np.int32)


class _Texts:
    """Texts of one part, sorted by id and text; rows that share an id count their words on."""

    def __init__(self, table: pa.Table):
        texts, ids = raw_texts(table), table.column("doc_id").to_pylist()
        self.order = sorted((k for k, x in enumerate(ids) if x is not None), key=lambda k: (ids[k], texts[k]))
        self.texts = [texts[k] for k in self.order]
        self.ids = np.array([ids[k] for k in self.order], np.int64)
        self.first = np.searchsorted(self.ids, self.ids)

    def marked(self, starts: np.ndarray, found: pa.Table, anywhere: bool) -> np.ndarray:
        """Flags of the words at the places that were found; with ``anywhere``, in each row of the id."""
        owner, _, place = gathered(found, np.uint8)
        marks = np.zeros(starts[-1] + 1, bool)
        row, end = np.searchsorted(self.ids, owner), np.searchsorted(self.ids, owner, side="right")
        while len(row):
            at = starts[row] + place
            marks[at[at < starts[row + 1]] if anywhere else at] = True
            more = (row + 1 < end) & anywhere
            row, end, place = row[more] + 1, end[more], place[more]
        return marks[:-1]


def _spread(marks: np.ndarray, size: int) -> np.ndarray:
    """Flags each place with a mark among the ``size`` places that end with it."""
    total = np.cumsum(np.r_[np.zeros(size, np.int64), marks])
    return total[size:] > total[:-size]


def remove_repeats(docs: DataFrame, parts: int | None = None, join_all: bool = False) -> DataFrame:
    """Cuts each word covered by ``WINDOW`` words in a row that also stand in a document with a smaller id.

    Keeps all rows and columns of ``docs`` (doc_id, text and any others) and adds
    n_words and n_removed, which replace columns of these names. A text that
    loses words becomes its other words joined by one space; with ``join_all``,
    so do the rest. Null text has no words and stays null, unless joined. Rows
    without an id are left alone and no source of repeats. Rows with the same id
    don't count against each other. ``parts`` is how many parts the work is dealt
    into, by default as the size of ``docs`` asks for; a part holds its share of the
    texts in memory.
    """
    parts = parts or parts_of(docs)
    docs = in_short_batches(docs).drop("n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    homes = max(1, parts // 2)  # each part answers each home with one row
    group = spare_name(docs, "home")
    home = home_of(homes).alias(group)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, starts = hash_texts(raw_texts(batch))
            row, at = _whole(starts, BLOCK)
            if len(row):
                keys = windows(hashes, BLOCK)[at]
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                yield dealt(share_of(keys, parts), ids[row], keys.astype(np.uint32), at - starts[row])

    def hits(entries: pa.Table) -> pa.Table:
        """Places of probes that meet a block of a smaller id, and of blocks that a larger id has met."""
        owner, keys, place = gathered(entries, np.uint32)
        order = np.argsort(keys)
        owner, keys, place = owner[order], keys[order], place[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        block, sizes = place % BLOCK == 0, np.diff(np.r_[first, len(keys)])
        least = np.repeat(np.minimum.reduceat(np.where(block, owner, np.iinfo(np.int64).max), first), sizes)
        most = np.repeat(np.maximum.reduceat(owner, first), sizes)
        return _answer(owner, place, (least < owner) | (block & (most > owner)))

    def _answer(owner: np.ndarray, place: np.ndarray, chosen: np.ndarray) -> pa.Table:
        owner, place = owner[chosen], place[chosen]
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        return pa.Table.from_batches([dealt(homes_of(owner, homes), owner, np.empty(len(owner), "V0"), place)])

    def candidates(texts: pa.Table, found: pa.Table) -> pa.Table:
        """The windows around hits, to be compared in full."""
        own = _Texts(texts)
        hashes, starts = hash_texts(own.texts)
        # A window is a candidate if one of the blocks it holds was hit: the mark lies at most that far behind its start.
        reach = WINDOW - BLOCK + 1
        near = _spread(own.marked(starts, found, anywhere=True)[::-1], reach)[::-1]
        row, at = _whole(starts, WINDOW)
        row, at = row[near[at]], at[near[at]]
        keys = windows(hashes, WINDOW)[at] if len(at) else np.empty(0, np.uint64)
        return pa.Table.from_batches([dealt(share_of(keys, parts), own.ids[row], keys, at - starts[own.first[row]])])

    def repeats(entries: pa.Table) -> pa.Table:
        """Places of the windows that a smaller id holds too."""
        owner, keys, place = gathered(entries, np.uint64)
        order = np.argsort(keys)
        owner, keys, place = owner[order], keys[order], place[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.r_[first, len(keys)]))
        return _answer(owner, place, least < owner)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        own = _Texts(texts)
        starts = np.zeros(len(own.texts) + 1, np.int64)
        words = [text.split() for text in own.texts]
        np.cumsum([len(x) for x in words], out=starts[1:])
        gone = _spread(own.marked(starts, found, anywhere=False), WINDOW)
        kept = texts.column("text").to_pylist()
        n_words, n_removed = [0] * len(kept), [0] * len(kept)
        for k in {*range(len(kept))} - {*own.order}:
            rest = (kept[k] or "").encode().split()
            n_words[k] = len(rest)
            if join_all:
                kept[k] = b" ".join(rest).decode()
        for row, k in enumerate(own.order):
            own_gone = gone[starts[row]:starts[row + 1]]
            n_words[k], n_removed[k] = len(own_gone), int(own_gone.sum())
            if n_removed[k] or join_all:
                kept[k] = b" ".join(itertools.compress(words[row], (~own_gone).tolist())).decode()
        columns = [pa.array(kept, pa.string()) if name == "text" else texts.column(name) for name in names]
        return pa.table([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=[*names, "n_words", "n_removed"])

    names, homed = docs.columns, docs.select("*", home).groupBy(group)
    found = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(blocks, DEALT).groupBy("part").applyInArrow(hits, DEALT)
    narrow = docs.select("doc_id", "text", home).groupBy(group)
    same = narrow.cogroup(found.groupBy("part")).applyInArrow(candidates, DEALT).groupBy("part").applyInArrow(repeats, DEALT)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return homed.cogroup(same.groupBy("part")).applyInArrow(cut, f"{kinds}, n_words long, n_removed long")
